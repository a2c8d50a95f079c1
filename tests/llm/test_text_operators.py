import random
from fractions import Fraction

from pyspark.sql import functions as F

from stratiform.llm.decontamination import find_contained
from stratiform.llm.html_text import extract_text, main_text
from stratiform.llm.language import PieceModel, identify_languages, learn_languages, words_of
from stratiform.llm.token_counts import PieceCounter, count_tokens
from stratiform.llm.vocabulary import piece_ids, read_vocabulary


def greedy(pieces, word):
    """Longest match from the left, piece by piece; 1 if that fails."""
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_automaton_counts_what_greedy_matching_builds():
    random.seed(1)
    word = lambda most: bytes(random.choice(b"abc") for _ in range(random.randint(1, most)))
    for _ in range(300):
        pieces = {word(5) for _ in range(random.randint(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(30):
            w = word(12)
            assert counter.count(w) == greedy(pieces, w), (pieces, w)
    pieces = piece_ids(read_vocabulary())
    counter = PieceCounter(pieces)
    for w in ("unbelievableness", " Straßenbahn", "世界", "aaaaaaaaaa"):
        assert counter.count(w.encode()) == greedy(pieces, w.encode())


def test_token_counts_of_odd_texts(spark):
    df = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "hello world", 9), (3, "hello world", 9), (4, "a " * 200_000, 9)], "id int, text string, n_tokens int")
    got = count_tokens(df)
    assert got.columns == df.columns
    assert sorted((r["id"], r["n_tokens"]) for r in got.collect()) == [(1, 0), (2, 0), (3, 2), (3, 2), (4, 200_001)]
    assert count_tokens(df.limit(0)).count() == 0


def segmentations(word):
    return [[word]] + [[word[:i], *rest] for i in range(1, len(word)) for rest in segmentations(word[i:])]


def test_word_probability_sums_all_segmentations():
    import base64
    import math

    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"abbaabbaab"]
    model = PieceModel(["x"], b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    weight = dict(zip(sorted(pieces), [0.1, 0.2, 0.15, 0.2, 0.2, 0.05, 0.1], strict=True))
    model.weights[:, 0] = list(weight.values())
    want = sum(math.prod(weight.get(p, 0) for p in s) for s in segmentations(b" abbaabbaabb"))
    assert abs(model.log_probabilities(["abbaabbaabb"])[0, 0] - math.log(want)) < 1e-9

    # Too long to list its segmentations: sums over those of each beginning, in exact fractions.
    for word in ("abbaabbaab" * 4, "ab" * 300):
        coded, sums = b" " + word.encode(), [Fraction(1)]
        for end in range(1, len(coded) + 1):
            sums.append(sum(sums[end - len(p)] * Fraction(w) for p, w in weight.items() if coded[:end].endswith(p)))
        want = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert abs(model.log_probabilities(["b", word, "a"])[1, 0] - want) < 1e-6


def test_numbers_are_no_letters():
    assert words_of("½ ² Ⅷ ① 12 _") == [] and words_of("Straße½x_É٣ж") == ["straße", "x", "é", "ж"]


def test_languages_of_held_out_and_odd_texts(spark):
    words = {"en": "the with and house over thing water".split(), "de": "der und nicht haus über wasser schon".split()}
    random.seed(2)
    rows = [(i, " ".join(random.choices(words[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(df.filter("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 %", "en"), (902, "", None), (903, "Water" * 5_000, None), (904, "½ ²", "en")], df.schema)
    got = {r["doc_id"]: r for r in identify_languages(df.filter("doc_id >= 80").unionByName(odd).withColumn("score", F.lit("x")), model).collect()}
    assert all(r["lang_pred"] == r["lang"] for i, r in got.items() if i < 900)
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 904)] == ["und"] * 4 and got[901]["score"] == 0
    assert 0 <= got[903]["score"] <= 1
    nothing = learn_languages(df.withColumn("lang", F.lit(None).cast("string")))
    assert identify_languages(df, nothing).head()["lang_pred"] == "und"
    assert identify_languages(df.limit(0), model).count() == 0


PAGE = """<html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href=/>Site</a></header><nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy now</div>
<article><h1>A &amp; B</h1><p><b>First  <i>para</i>graph
goes on.<br><p>Short.</p><ul><li>one<li>two</ul><form>Name <input></form></article>
<aside>Other stories</aside><section id="comments"><p>Nice post, thank you so much for it, really</p></section>
<div class="cookie-notice">We use cookies</div><footer>&copy; us</footer></body></html>"""


def test_main_text_is_the_article():
    assert main_text(PAGE) == "A & B\nFirst paragraph goes on.\nShort.\none\ntwo"
    plain = PAGE.replace("<article>", '<div class="post">').replace("</article>", "</div>")
    assert main_text(plain) == main_text(PAGE)


def test_names_of_wrappers_do_not_hide_the_article():
    want = main_text(PAGE)
    for wrapper in ('div class="content has-sidebar"', 'div id="page" class="no-comments"', 'div class="widget"', "form"):
        around = PAGE.replace("<article>", f"<{wrapper}><article>").replace("</article>", f"</article></{wrapper.split()[0]}>")
        assert main_text(around) == want
        assert main_text(around.replace("article>", "section>")) == want
    for name in ("entry-header", "header"):
        assert main_text(PAGE.replace("<h1>", f'<header class="{name}"><h1>').replace("</h1>", "</h1></header>")) == want


def test_articles_of_plain_blocks_are_whole():
    paragraphs = [f"Paragraph {i} has a dozen words or so, as those of articles often do." for i in range(50)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = f'<body><div class="top-links"><a href=/>Home</a></div><div><h1>Title</h1><p>Lead</p><div class="body">{body}</div></div></body>'
    assert main_text(page).endswith("\n".join(["Title", "Lead", *paragraphs]))
    sections = f"<div><div>{body}</div><div><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p></div></div>"
    assert main_text(sections).split("\n") == [*paragraphs, *paragraphs[:2]]


def test_ratios_tell_menus_from_text(monkeypatch):
    paragraphs = [f"Paragraph {i} has a dozen words or so, as those of articles often do." for i in range(8)]
    article = ["Title", *paragraphs, "Short.", "The report", *paragraphs, "one", "two"]
    links = "".join(f"<a href=/{i}>{name}</a> " for i, name in enumerate(("Home", "News of the day from everywhere", "Sport")))
    text = "".join(f"<p>{line}</p>" for line in paragraphs)
    body = f"<h1>Title</h1>{text}<p>Short.</p><p><a href=/r>The report</a></p>{text}<ul><li>one<li><a href=/2>two</a></ul>"
    others = (  # made up: names as site builders give them, and one that says nothing
        '<ol class="commentlist"><li><p>Nice post, thank you so much for it, really</p></li></ol>',
        '<div class="responses"><p>I do not agree with any of that at all.</p></div>',
        '<div class="adsbygoogle">Buy now</div>',
        f'<ul class="main-links"><li>{links.replace("</a> ", "</a></li><li>")}</ul>',
        f'<div class="q7">{links}</div>',
    )
    pages = [page for other in others for page in (f"<div>{body}</div>{other}", f"<div>{other}{body}</div>", other + body, body + other)]
    for page in pages:
        assert main_text(page).split("\n") == article
    monkeypatch.setattr("stratiform.llm.html_text.smooth", lambda ratios, sigma: [0.0] * len(ratios))
    assert main_text(pages[-1]).split("\n") != article  # without ratios the links stay


def test_parts_of_an_article_of_plain_blocks():
    paragraph = "This paragraph has a dozen words or so, as those of articles often do."
    part = f"<div><p>{paragraph}</p><p>{paragraph}</p></div>"
    assert main_text(f"<div><div>Site</div><div>{part}{part}</div></div>").split("\n")[-4:] == [paragraph] * 4


def test_odd_pages(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "no tags &lt;here&gt;"), (4, "<p>open <!-- x --><b"), (5, PAGE), (5, PAGE), (6, "<div>" * 3_000 + "deep")], "page_id int, html string")
    got = extract_text(df.withColumn("text", F.lit(1)))
    texts = [r["text"] for r in got.orderBy("page_id").collect()]
    assert texts == ["", "", "no tags <here>", "open", main_text(PAGE), main_text(PAGE), "deep"]
    assert extract_text(df.limit(0)).count() == 0


def test_contained_items_are_found_exactly(spark):
    random.seed(3)
    words = lambda n: [random.choice("abcdefghij") + random.choice("klmnop") + str(random.randint(0, 30)) for _ in range(n)]
    items = [(i, words(random.randint(5, 60))) for i in range(30)] + [(90, words(4)), (91, []), (92, words(9))]
    docs = []
    for d in range(120):
        text = words(random.choice([0, 3, 40, 3_000]))
        if d % 3 == 0:
            item = list(random.choice(items)[1])
            for _ in range(random.randint(0, 2)):
                if item:
                    item[random.randrange(len(item))] = "changed"
            text[len(text) // 2 : len(text) // 2] = item
        docs.append((d, text))
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    want = {(d, i): len(runs(w) & runs(t)) / len(runs(w)) for d, t in docs for i, w in items if runs(w) and len(runs(w) & runs(t)) >= 0.8 * len(runs(w))}
    doc_rows = spark.createDataFrame([(d, ", ".join(t).upper()) for d, t in docs] + [(500, None), (None, "x"), (0, ", ".join(docs[0][1]))], "doc_id long, text string")
    item_rows = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(93, None), (92, " ".join(items[-1][1]))], "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_contained(doc_rows, item_rows).collect()}
    assert want and got == want
    assert find_contained(doc_rows, item_rows.limit(0)).count() == 0
    assert find_contained(doc_rows.limit(0), item_rows).count() == 0
