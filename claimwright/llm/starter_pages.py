"""Synthetic pages in common layouts, used to train the extractor on elements a corpus's markup may not label."""

import random
from collections.abc import Iterator

_NUM_PAGES = 250
_LAYOUT_TEMPLATES = (
    "{before}{article}{after}",
    "<div>{before}<div>{article}</div>{after}</div>",
    "{before}<main>{article}{after}</main>",
    "<table><tr><td>{before}</td><td>{article}</td><td>{after}</td></tr></table>",
    "{before}<table><tr><td>{motto}<tr><td>{links}<td>{article}<td>{blurb}<tr><td>{motto}</table>{after}",
)
_TITLE_TEMPLATES = (
    "<h1>{}</h1>",
    "<h1>{}</h1>",
    "<header><h1>{}</h1></header>",
    "<div><h1>{}</h1></div>",
    "<h2>{}</h2>",
    "",
)
_PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<p>{}</p>",
    "<p>{}</p>",
    "<div>{}</div>",
    "{}<br><br>",
)
_SECTION_TEMPLATES = ("{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>")
_ARTICLE_TEMPLATES = (
    "<article>{}{}</article>",
    "<article>{}<div>{}</div></article>",
    "<div class=post>{}{}</div>",
    "<table><tr><td class=story>{}{}</td></tr></table>",
)


class _PageGenerator:
    """Generates HTML pages with placeholder text, since the extractor uses no vocabulary features."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["words"] * self._random.randint(min_words, max_words))

    def _paragraph(
        self, min_words: int, max_words: int, template: str = "<p>{}</p>"
    ) -> str:
        return template.format(
            self._words(min_words, max_words) + self._random.choice("....?! ")
        )

    def _repeat(self, template: str, max_words: int, max_repeats: int) -> str:
        return "".join(
            template.format(self._words(1, max_words))
            for _ in range(self._random.randint(2, max_repeats))
        )

    def _links(self, max_words: int) -> str:
        link_list = f"<ul>{self._repeat('<li><a>{}</a></li>', max_words, 7)}</ul>"
        return self._random.choice(
            [link_list, self._repeat("<a>{}</a> ", max_words, 7)]
        )

    def _some(self, *parts: str) -> str:
        return "".join(
            part
            for part in self._random.sample(parts, len(parts))
            if self._random.random() < 0.6
        )

    def _advert(self) -> str:
        text = self._words(2, 25)
        return f"<div class=ad>{self._random.choice([text, f'{text}.', f'<a>{text}</a>', f'<p>{text}.</p>'])}</div>"

    def _sidebar(self) -> str:
        return f"<aside><h3>{self._words(1, 3)}</h3>{self._some(self._links(8), self._paragraph(8, 60))}</aside>"

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        comments = (
            f"<{tag}>{self._some(f'<div>{self._words(1, 4)}</div>')}{self._paragraph(3, 90)}</{tag}>"
            for _ in range(self._random.randint(1, 6))
        )
        return f"<section id=comments>{self._some(f'<h2>{self._words(1, 2)}</h2>')}{''.join(comments)}</section>"

    def _article(self) -> str:
        title_template, paragraph_template, section_template, article_template = map(
            self._random.choice,
            (
                _TITLE_TEMPLATES,
                _PARAGRAPH_TEMPLATES,
                _SECTION_TEMPLATES,
                _ARTICLE_TEMPLATES,
            ),
        )
        sections = []
        for _ in range(self._random.randint(1, 8)):
            optional_blocks = [
                self._paragraph(1, 8),
                f"<h2>{self._words(1, 6)}</h2>",
                f"<h3>{self._words(1, 6)}</h3>",
                f"<ul>{self._repeat('<li>{}</li>', 12, 5)}</ul>",
                f"<table><tr>{self._repeat('<td>{}</td>', 3, 5)}</tr></table>",
                f"<blockquote>{self._paragraph(5, 40)}</blockquote>",
                f"<p>{self._words(0, 12)} <a>{self._words(1, 6)}</a>.</p>",
                f"<div>{self._words(20, 120)}.</div>",
                self._links(6),
                self._advert(),
            ]
            sections.append(
                section_template.format(
                    self._paragraph(8, 140, paragraph_template)
                    + self._some(self._random.choice(optional_blocks))
                )
            )
        return article_template.format(
            title_template.format(self._words(1, 12)), "".join(sections)
        )

    def page(self) -> str:
        site_name = self._random.choice(["<div>{}</div>", "<h1>{}</h1>"]).format(
            self._words(1, 8)
        )
        menu = self._random.choice(["{}", "<nav>{}</nav>"]).format(self._links(2))
        header = f"<header>{self._some(site_name)}{menu}</header>"
        cookie_banner = f"<div class=cookie>{self._paragraph(8, 50)}<button>{self._words(1, 2)}</button></div>"
        form = (
            f"<form>{self._paragraph(2, 20)}<button>{self._words(1, 2)}</button></form>"
        )
        footer = (
            f"<footer>{self._some(self._links(2))}{self._paragraph(3, 30)}</footer>"
        )
        unlabelled_block = f"<div>{self._random.choice([self._links(3), self._paragraph(2, 40)])}</div>"
        before = self._some(
            header,
            cookie_banner,
            self._advert(),
            self._some(self._sidebar(), unlabelled_block),
        )
        after = self._some(
            self._comments(), self._sidebar(), form, self._advert(), unlabelled_block
        )
        blurb = self._paragraph(5, 40, self._random.choice(["{}", "<p>{}</p>"]))
        table_cells = {
            "motto": self._words(1, 10),
            "links": self._links(2),
            "blurb": blurb,
        }
        layout = self._random.choice(_LAYOUT_TEMPLATES)
        return layout.format(
            before=before, article=self._article(), after=after, **table_cells
        ) + self._some(footer)


def generate_starter_pages() -> Iterator[str]:
    """Generate a deterministic set of pages whose markup identifies the article blocks."""
    return (_PageGenerator(seed).page() for seed in range(_NUM_PAGES))
