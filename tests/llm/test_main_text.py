"""Main text of pages made up for the test, of layouts that the field wasn't trained on."""

from pricebars.llm.main_text import extract_main_text, main_text, read_blocks, train_field, training_pages

FIELD = train_field()


def test_labelled_pages_are_learnt():
    for page in training_pages():
        blocks = read_blocks(page)
        assert FIELD.decode([(t, n, a - {"<keep>"}) for t, n, a in blocks]) == ["<keep>" in a for _, _, a in blocks]


def test_text_ends_an_open_head():
    assert [text for text, *_ in read_blocks("<head><title>T</title>\n Plain words<p>More")] == ["Plain words", "More"]
    assert [text for text, *_ in read_blocks("<head><template><p>Never shown</p></template></head><p>Shown")] == ["Shown"]


def test_unseen_pages(spark):
    pages = {
        "<html><head><title>T</title><style>p{}</style><script>var x='</p>';</script></head><body><nav><ul><li><a href=x>Menu</a></li></ul></nav>"
        "<article><h1>A &amp; B</h1><p>One\n two<br>three &eacute; <b>bold.</p><p>Next one ends here.</p></article>"
        "<section class='comments'><p>A reader's own words here.</p></section><footer>&copy; all</footer>": "A & B\n\nOne two three é bold.\n\nNext one ends here.",
        "<article><p>Cut off in the mid": "Cut off in the mid",
        "<head><title>T</title><body><article><p>Story": "Story",
        "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p{}</style>\n<article><p>No body tag": "No body tag",
        "": "", None: "", "<nav><a>only</a></nav>": "",
    }
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.html: r.text for r in extract_main_text(rows, FIELD).collect()}
    assert found == pages
    assert extract_main_text(rows.limit(0), FIELD).count() == 0


def test_plain_pages():
    """Articles that no element marks as such, in layouts that the field wasn't trained on."""
    mill = "It stood by the river for two hundred years."
    pages = {
        f"<html><body><div><a href=/>Home</a> <a href=/x>Shop</a></div><div><h1>The old mill</h1><p>{mill}</p><p>Now it is gone.</p></div><div>© 2021 Mill news</div></body></html>": f"The old mill\n\n{mill}\n\nNow it is gone.",
        f"<html><body>{mill}</body></html>": mill,
        f"<body>{mill}<p>Nobody knows <button>Play</button>why it <svg><path d=''></path></svg>burnt <script>x()</script>last night.<hr><a>Back</a></body>": f"{mill}\n\nNobody knows why it burnt last night.",
        f"<table><tr><td><a>Home</a><br><a>News</a></td><td><h2>Old mill</h2><p>{mill}</p></td></tr></table>": f"Old mill\n\n{mill}",
        f"<div class=wrapper><div class=masthead>Mill news</div><div class=story><p>{mill}</p><p>No more</p></div><div class=sidebar><p>Stories that others read.</p></div></div>": f"{mill}\n\nNo more",
    }
    assert {page: main_text(page, FIELD) for page in pages} == pages


def test_very_deep_pages():
    deep = "".join(f"<div class='part{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}'><p>Words {i}." for i in range(50_000))
    page = f"<article><p>First words of it.</p>{deep}"
    assert main_text(page, FIELD).startswith("First words of it.")
