"""Synthetic web pages in several layouts, with the expected main text of each page."""

from __future__ import annotations

import random

from tests.llm.corpora import prose

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav><ul>{menu}</ul></nav></header>
        <div class=cookie>{notice}</div><main><article><h1>{title}</h1>{body}</article>
        <section><h3>Comments</h3>{comments}<form><textarea>x</textarea></form></section></main>
        <aside><p>{about}<ul>{teasers}</ul></aside><footer>{foot}</footer>""",
    "named": """<div id=top-header><h1>{site}</h1><ul class=menu>{menu}</ul></div>
        <div class="wrap has-sidebar"><div id=content><div class=post><h2>{title}</h2>{body}</div>
        <div class=ad>{advert}</div><div id=comments>{comments}</div></div>
        <div class=sidebar><p>{about}<ul>{teasers}</ul></div></div><div id=footer>{foot}</div>""",
    "bare": """<div><ul>{menu}</ul></div><div><p>{notice}</div>
        <div><div><h1>{title}</h1>{body}</div><div>{advert}</div>
        <div><h3>{site} readers</h3>{comments}</div></div>
        <div><p>{about}<ul>{teasers}</ul></div><div>{foot}</div>""",
    "split": """<div><h2>{site}</h2><ul>{menu}</ul><div class=a><div class=b><h1>{title}</h1></div>
        <div class=c>{body}</div><div class=d><h3>Replies</h3>{comments}</div></div>{foot}</div>""",
    "table": """<table><tr><td colspan=3>{site}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}
        <td><p>{about}<ul>{teasers}</ul>{advert}<tr><td>{foot}</table>""",
    "flat": "<ul>{menu}</ul><p>{about}<h1>{title}</h1>{body}<hr><p>{foot}",
}
_PASSAGE_TEMPLATES = [
    "<p>{}</p>",
    "<p>{}</p>",
    "<h3>{}</h3><p>{}</p>",
    "<ul><li>{}<li>{}</ul>",
    "<blockquote><p>{}</blockquote>",
    "<div>{}<br><br>{}</div>",
    "<table><tr><td>{}<td>{}<tr><td>{}</table>",
]


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(page_id)

    def generate_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(40), rng.randint(min_words, max_words))

    blocks, body = [generate_text(3, 8)], ""
    for template in [
        _PASSAGE_TEMPLATES[0],
        *rng.choices(_PASSAGE_TEMPLATES, k=rng.choice([0, 1, 2, 8])),
    ]:
        texts = [generate_text(8, 70) for _ in range(template.count("{}"))]
        blocks = blocks + texts
        body = body + template.format(*texts)
    comments = (
        f"<div><b>{generate_text(1, 2)}</b><p>{generate_text(9, 60)}</div>"
        for _ in range(page_id % 7)
    )
    html = LAYOUTS[layout].format(
        title=blocks[0],
        body=body,
        comments="".join(comments),
        teasers="".join(f"<li><a href=/>{generate_text(4, 9)}</a>" for _ in range(5)),
        advert=prose(100 + rng.randrange(20), 14),
        notice=prose(1, 25) * (page_id % 2),
        menu="".join(f"<li><a href=/>{word}</a>" for word in prose(2, 6).split()),
        site="Daily",
        about=prose(3, 40),
        foot=prose(4, 12),
    )
    return f"<title>{blocks[0]} | Daily</title><body>{html}", "\n\n".join(blocks)
