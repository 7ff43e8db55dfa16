"""Test HTML block parsing, the BiLSTM labeller and main text extraction on synthetic pages."""

from statistics import mean

import numpy as np
import pytest

from tests.llm.plain import prose
from tests.support import assert_same_rows
from zonetally.llm.bilstm import BiLSTM
from zonetally.llm.html_blocks import parse
from zonetally.llm.html_layouts import MAIN_TEXT_MARKER, LayoutGenerator
from zonetally.llm.main_text import extract_main_text, train_labeller

PAGES_SCHEMA = "page_id long, html string"
TITLE = "A title"
FIRST = prose(1, 55)
SECOND = prose(2, 77)
OTHER = prose(3, 22)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p>"
MENU_HTML = "<ul>" + "<li><a href='/'>Home page</a>" * 4 + "</ul>"
LAYOUTS = [
    f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class="cookie-notice">{OTHER}</div>
    <main><article>{ARTICLE_HTML}</article><section id=comments><h2>Comments</h2>
    <article><p>{OTHER * 9}</p></article></section></main><aside><p>{OTHER}</aside>
    <form><label>Mail</label><input><button>Send</button></form><footer>{OTHER}</footer>""",
    f"""<div id="topbar">{MENU_HTML}</div><div class="page with-sidebar"><div class="postContent">
    <h1>{TITLE}</h1><p>{FIRST}</p><div class="ad">{OTHER}</div><p>{SECOND}</p></div>
    <div class="sidebar"><p>{OTHER}</p></div></div><div class="foot">{OTHER}</div>""",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>All rights reserved</p></div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Made by hand</table>",
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{OTHER}</aside><p>{SECOND}",
    f"<header><h1>Site</h1></header><div id=content-sidebar-wrap>{ARTICLE_HTML}<aside>{MENU_HTML}",
    f"<nav>{MENU_HTML}</nav><article class='has-comments'>{ARTICLE_HTML}</article><footer>{OTHER * 9}",
    f"<body><form>{ARTICLE_HTML}</form></body>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller(frame):
    return train_labeller(frame([], PAGES_SCHEMA))


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p> &lt;&amp;&#233;&nbsp;x </p>",
            ["a bc d e", "<&é x"],
        ),
        ("a<br> <br>b<hr>c", ["a", "b", "c"]),
        (
            "<title>t</title><SCRIPT>'<p>x'</script><!-- <p>y --><style>z</style>a",
            ["a"],
        ),
        (
            "<p title='>'>1 < 2 <3</i></div><span hidden>x</span><svg/>!",
            ["1 < 2 <3", "!"],
        ),
        ("a<!-- open", ["a"]),
        ('a<p x="open', ["a"]),
        pytest.param("<div>" * 50_000 + "&#" + "9" * 9_000, ["�"], id="deep"),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert [block.text for block in parse(html)[1]] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLSTM(3, width=2)
    model.weights = {
        name: weights.astype(float) for name, weights in model.weights.items()
    }
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = np.ones(9)

    def compute_loss() -> float:
        return np.logaddexp(0, -model.logits(inputs, offsets)).mean()

    for name, gradient in model.gradients(inputs, offsets, labels).items():
        loss_before = compute_loss()
        step = rng.normal(size=gradient.shape) * 1e-7
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_bilstm_learns_bidirectional_dependencies():
    signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (300, 6))
    labels = np.repeat((signs[:, 0] > 0) & (signs[:, -1] > 0), 6)
    inputs = np.stack([signs.ravel(), signs.ravel() ** 2], 1)
    offsets = np.arange(0, 1801, 6)
    model = BiLSTM(2).fit(inputs, offsets, labels, steps=200)
    assert np.mean((model.logits(inputs, offsets) > 0) == labels) > 0.99


def test_extracts_main_text_from_layouts_and_edge_cases(frame, labeller):
    long_page = "<nav>Menu</nav><article>" + f"<p>{OTHER}" * 20_000
    expected_by_html = dict.fromkeys(LAYOUTS, f"{TITLE}\n{FIRST}\n{SECOND}")
    expected_by_html |= {None: "", "": "", f"<nav>{MENU_HTML}</nav>": "", FIRST: FIRST}
    expected_by_html[long_page] = "\n".join([OTHER] * 20_000)
    rows = [*enumerate(expected_by_html), (0, LAYOUTS[0]), (None, ARTICLE_HTML)]
    result_df = extract_main_text(frame(rows, PAGES_SCHEMA, "text"), labeller).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df.collect(),
        [(page_id, expected_by_html[html]) for page_id, html in rows],
    )
    assert extract_main_text(frame([], PAGES_SCHEMA), labeller).collect() == []
    assert (
        extract_main_text(frame([(1, None)], PAGES_SCHEMA), labeller).first().text == ""
    )


def test_generalises_to_unseen_pages(frame, labeller):
    generator = LayoutGenerator(prose(9, 500).split(), seed=99)
    pages = [generator.page() for _ in range(300)]
    unlabelled_df = frame(
        enumerate(page.replace(MAIN_TEXT_MARKER, "") for page in pages), PAGES_SCHEMA
    )
    is_correct = []
    for row in extract_main_text(unlabelled_df, labeller).collect():
        blocks = [
            block.text
            for block in parse(pages[row.page_id])[1]
            if MAIN_TEXT_MARKER in block.text
        ]
        is_correct.append(row.text == "\n".join(blocks).replace(MAIN_TEXT_MARKER, ""))
    assert mean(is_correct) > 0.88
