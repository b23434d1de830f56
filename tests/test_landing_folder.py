"""Reading a landing folder of CSV files with differing headers."""

import os
from collections import Counter

from pricebars.sources.landing import list_price_files, read_landing_folder
from pricebars.plans.warehouse import load_folder
from pricebars.sources.tables import read_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def _folder(scratch):
    landing = os.path.join(scratch, "prices")
    # Made-up price files for the test, dirty on purpose.
    _write(landing, "Alpha Coin-X.csv",
           "Date,Open,High,Low,Close,Volume,Currency\n"
           "2021-01-01,1,2,0.5,1.5,100,usd\n"
           "2021-01-01,1.0,2,0.5,1.5,100,\" USD \"\n"
           "junk,1,2,0.5,1.5,100,USD\n"
           "2021-01-02,N/A,2,0.5,1.5,100,USD\n"
           "2021-01-03,1,2,0.5,1.5,,USD\n"
           "2021-01-03,1,2,0.5,1.5,0,USD\n"
           "2021-01-04,4e-9,2,4e-9,5e-9,7.9,USD\n")
    _write(landing, "b+c.v2.csv", " date ,CLOSE,Low,High,Open,Volume,Currency\n2021-01-01,20,9,21,10,5,eur\n")
    _write(landing, "_staging Gamma.csv", "Date,Open,High,Low,Close,Volume\n2021-02-01,3,4,2,3.5,1.9\n")
    _write(landing, "Delta.csv", "Date,Open,High,Low,Close,Volume,Marketcap,Currency\n2021-02-01,1,1,1,1,1,\"1,000\",USD\n")
    _write(landing, "Empty.csv", "Date,Open,High,Low,Close\n")
    _write(landing, "Gamma.csv.bak", "Date,Open,High,Low,Close\n2021-02-01,9,9,9,9\n")
    _write(landing, "archive/Old.csv", "Date,Open,High,Low,Close\n2021-02-01,9,9,9,9\n")
    return landing


def test_lists_only_csv_files_directly_in_the_folder(scratch):
    landing = _folder(scratch)
    names = sorted(f.path.rsplit("/", 1)[-1] for f in list_price_files(landing))
    assert names == ["Alpha Coin-X.csv", "Delta.csv", "Empty.csv", "_staging Gamma.csv", "b+c.v2.csv"]


def test_aligns_columns_by_header_name(spark, scratch):
    landing = _folder(scratch)
    rows = read_landing_folder(spark, landing).collect()
    by_file = Counter(r.path.rsplit("/", 1)[-1] for r in rows)
    assert by_file == {"Alpha Coin-X.csv": 7, "b+c.v2.csv": 1, "_staging Gamma.csv": 1, "Delta.csv": 1}
    bc = [r for r in rows if r.path.endswith("b+c.v2.csv")][0]
    assert (bc.date, bc.open, bc.high, bc.low, bc.close, bc.currency) == ("2021-01-01", "10", "21", "9", "20", "eur")
    gamma = [r for r in rows if "Gamma" in r.path][0]
    assert gamma.currency is None and gamma.volume == "1.9"
    delta = [r for r in rows if r.path.endswith("Delta.csv")][0]
    assert delta.marketcap == "1,000" and delta.currency == "USD"


def test_folder_load_appends_clean_rows(spark, scratch):
    landing = _folder(scratch)
    warehouse = os.path.join(scratch, "warehouse")
    load = load_folder(spark, landing, warehouse)
    appended = load.appended.collect()
    assert len(appended) == 7
    assert len({r.id for r in appended}) == 7 and len({r.loaded_at for r in appended}) == 1
    assert {r.token_name for r in appended} == {"Alpha_Coin_X", "b+c.v2", "_staging_Gamma", "Delta"}
    counts = load.counts.first()
    assert (counts.rows_read, counts.tokens_read, counts.rows_kept, counts.tokens_kept, counts.rows_written) == (10, 4, 7, 4, 7)
    again = load_folder(spark, landing, warehouse)
    assert min(r.id for r in again.appended.collect()) > max(r.id for r in appended)
    assert read_table(spark, warehouse, "raw_token_prices").count() == 14


def test_reads_names_with_brackets_and_any_number_of_columns(spark, scratch):
    landing = os.path.join(scratch, "prices")
    # Made-up price files for the test.
    bar = "Date,Open,High,Low,Close\n2021-01-01,1,1,1,1\n"
    names = ["Foo [1].csv", "Bar{x}.csv", "Baz{a,b}*?.csv", "Foo 1.csv"]
    for name in names:
        _write(landing, name, bar)
    extra = [f"Extra{i}" for i in range(40)]
    _write(landing, "Wide.csv", ",".join([*extra, "Close", "Date"]) + "\n" + ",".join([*["x"] * 40, "7", "2021-01-02"]) + "\n")
    rows = read_landing_folder(spark, landing).collect()
    assert Counter(r.path.rsplit("/", 1)[-1] for r in rows) == dict.fromkeys([*names, "Wide.csv"], 1)
    assert [(r.close, r.date) for r in rows if r.path.endswith("Wide.csv")] == [("7", "2021-01-02")]


def test_quoted_fields_may_hold_line_breaks(spark, scratch):
    landing = os.path.join(scratch, "prices")
    # Made-up price files for the test; both readers must agree.
    text = 'Note,"Open",High,Low,Close,Date\r\n"a\nb, ""c""",1,2,1,2,2021-01-01\r\n\r\nplain,3,4,3,4,2021-01-02\r\n'
    for name in ("Seen.csv", "_hidden.csv"):
        _write(landing, name, text)
    rows = read_landing_folder(spark, landing).collect()
    assert Counter((r.path.rsplit("/", 1)[-1], r.date, r.open, r.close) for r in rows) == Counter(
        (name, *bar) for name in ("Seen.csv", "_hidden.csv") for bar in (("2021-01-01", "1", "2"), ("2021-01-02", "3", "4")))


def test_a_folder_of_many_files_is_read_in_one_pass(spark, scratch):
    landing = os.path.join(scratch, "prices")
    # Made-up price files for the test.
    for number in range(60):
        _write(landing, f"Coin {number}.csv", f"Close,Date,Open,High,Low\n{number},2021-01-01,1,1,\n")
    rows = read_landing_folder(spark, landing)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Scan csv" not in plan
    assert sorted((int(r.close), r.low) for r in rows.collect()) == [(number, None) for number in range(60)]
