"""Token counts against a plain split, on token files made up for the test."""

import numpy as np

from pricebars.llm.token_counts import count_document_tokens


def test_counts_across_block_edges(spark, scratch):
    rng, wanted = np.random.default_rng(1), {}
    for name, n, share in [("a", 1000, 0.1), ("b", 997, 0.002), ("c", 64, 1.0), ("d", 0, 0), ("e", 7, 0.0), ("f", 128, 0.5)]:
        ids = np.where(rng.random(n) < share, 9, rng.integers(10, 60_000, n)).astype("<u2")
        ids.tofile(f"{scratch}/{name} 1.bin")
        runs, start = [], 0
        for end in [*np.flatnonzero(ids == 9).tolist(), n]:
            if end < n or start < n:
                runs.append((len(runs), start, end - start))
            start = end + 1
        wanted[name] = runs
    found = {name: [] for name in wanted}
    for r in count_document_tokens(spark, scratch, 9, block_tokens=64).orderBy("path", "number").collect():
        found[r.path.rsplit("/", 1)[1][0]].append(tuple(r[1:]))
    assert found == wanted


def test_running_sums_get_no_separators(spark, scratch):
    np.array([1, 9, 2, 9], dtype="<u2").tofile(f"{scratch}/a.bin")
    waiting, windows = [count_document_tokens(spark, scratch, 9)._jdf.queryExecution().optimizedPlan()], []
    while waiting:
        node = waiting.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        waiting += children
        if node.nodeName() == "Window":
            windows.append(children[0].schema().simpleString())
    assert windows and not any("array" in columns for columns in windows)
