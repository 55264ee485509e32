"""Pages with known main text."""

from storelens.llm.html_text import extract_text, main_text

SENTENCE = "This is the story of a house that stood on the hill and was seen by all."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var t = "</p>";</script></head>
    <body class="with-sidebar"><header><p>{SENTENCE}</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <!-- <p>hidden</p> --><div class="ad banner">{SENTENCE}</div>
    <article><header><h1>A   title</h1></header><p><b>Bold &amp; <i>plain</i><br>text<p>No.</p>
    <p title="a > b">{SENTENCE}</p><form><label>Name</label><input value="x"></form>
    <aside><p>{SENTENCE}</p></aside><p>caf&eacute;&nbsp;&#8364;5</p>
    <div class="reader comments"><p>{SENTENCE}</p></div></article>
    <p>{SENTENCE}</p><footer>&copy; someone</footer></body></html>"""
    assert main_text(page) == f"A title\n\nBold & plain text\n\nNo.\n\n{SENTENCE}\n\ncafé €5"


def test_names_do_not_leave_out_what_holds_an_article():
    beside = f'<div class="sidebar"><p>{SENTENCE}</p></div>'
    article = f"<article><p>{SENTENCE}</p><p>Yes.</p></article>"
    for page in (f'<div class="has-sidebar">{beside}{article}</div>',
                 f'<div id="search"><div class="social notice"><section>{article}</section></div>{beside}</div>',
                 f'<div class="has-sidebar">{beside}<main class="x"><p>{SENTENCE}</p><p>Yes.</p></main></div>',
                 f'<main><div class="with-comments">{article}</div>{beside}</main>',
                 article.replace("<article>", '<article class="post comments-open">')):
        assert main_text(page) == f"{SENTENCE}\n\nYes."
    assert main_text(f'<div role="complementary">{article}</div><div hidden>{article}</div>{beside}') == ""


def test_names_made_from_titles_leave_nothing_out():
    kept = (f'<h2 id="search">Search</h2><section id="how-to-share-files"><p>{SENTENCE}</p></section>'
            f'<p class="text-social-sciences">Yes.</p><section id="related"><h2 id="notice">Notice</h2></section>')
    out = "".join(f'<div {name}><p>{SENTENCE}</p></div>' for name in (
        'id="comments"', 'class="comment-list"', 'class="ad-slot wide"', 'class="cookie-notice"', 'class="related-posts"'))
    for page in (f"<article>{kept}{out}</article>", f"<main>{out}{kept}</main>"):
        assert main_text(page) == f"Search\n\n{SENTENCE}\n\nYes.\n\nNotice"
    assert SENTENCE in main_text(f'<div><section id="how-to-share-files"><p>{SENTENCE}</p></section></div>')


def test_rules_decide_where_markup_does_not():
    page = (f"<div>Home</div><div><a href=1>One link</a> <a href=2>another link</a></div><div>{SENTENCE}</div>"
            f"<div>Yes.</div><div>{SENTENCE}</div><div><a href=3>More links of this site</a></div><div>Imprint</div>")
    assert main_text(page) == f"{SENTENCE}\n\nYes.\n\n{SENTENCE}"


def test_other_languages_are_decided_by_length():
    russian = "Старый дом стоял на холме над рекой, и его было видно из каждого окна деревни."
    chinese = "山上有一座老房子，村里每一扇窗户都能看见它，河水从山下慢慢流过。"
    polish = "Stary dom stał nad rzeką i widać go było z każdego okna we wsi pod lasem."
    for text in (russian, chinese, polish):
        page = (f"<div><a href=1>{text}</a></div><div>Menu</div><div><p>{text}</p><p>1.</p><p>{text}</p>"
                f"<p>{text}</p></div><div>Menu</div><div><a href=2>{text}</a></div>")
        assert main_text(page) == f"{text}\n\n1.\n\n{text}\n\n{text}"
        assert main_text(f"{page}<div>2027</div><div>{SENTENCE}</div>").count(text) == 3
        links = "<ul><li><a href=1>One</a></li></ul>" * 3
        assert text in main_text(f"<article>{links}<p>{text}</p>{links}</article>")


def test_broken_and_odd_pages(spark):
    assert main_text("<article><p>cut &am") == "cut &am"
    assert main_text("<article><p>text<foo") == "text"
    assert main_text("<article><p>a < b and c</p></b></div></article>") == "a < b and c"
    assert main_text("<p>" * 50_000 + "<" * 50_000) == ""
    assert main_text("<article>" + "<b><a href='" * 20_000) == ""
    rows = [(1, "u", None, 3), (2, None, "", 3), (3, "u", "<article>Hi \U0001f600</article>", 3), (3, "u", "<nav>x</nav>", 3),
            (None, "u", "<article><p>" + "word " * 200_000, 3)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    assert [(r.text[:4], r.n_chars) for r in found] == [("", 0), ("", 0), ("Hi \U0001f600", 4), ("", 0), ("word", 999_999)]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
