"""A small labelled training set of page layouts, for users without labelled pages of their own.

The pages are synthetic. The classifier uses only the structural features of a block, so the text is filler.
"""

import random
import re
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.joins import local_table

# The ``story`` and ``more`` placeholders expand to the main text.
_SEMANTIC_LAYOUTS = (
    "<header>{line}<nav>{menu}</nav></header><div>{blurb}</div><article>{story}<aside>{teasers}</aside>{more}</article>"
    "<div>{comments}</div><footer>{line}</footer>",
    "<nav>{menu}</nav><div class='ad'>{blurb}</div><main><article>{story}{more}<section class='comments'>{comments}"
    "</section></article><div>{teasers}</div></main><form>{blurb}</form><div>{line}</div>",
    "<div id='cookie-notice'><p>{blurb}</p></div><div>{menu}</div><div class='post'>{story}<div class='promo'>{teasers}"
    "</div>{more}</div><div class='sidebar'>{teasers}</div><div id='comments'>{comments}</div><p>{line}</p>",
    "<nav>{links}</nav>{story}{more}<div class='comments'>{comments}</div><footer><p>{blurb}</p></footer>",
    "<article>{story}{more}</article>",
    "<nav>{menu}</nav><div class='banner'>{line}</div><article>{brief}</article><footer>{line}</footer>",
    "<div>{links}</div><main>{more}<div class='share'>{links}</div>{more}</main>",
    "<header><h1>{line}</h1>{menu}</header><main>{story}<form><p>{blurb}</p></form>{more}</main>{cards}",
    "<header>{links}</header><main><article><header>{headline}<div>{byline}</div></header>{more}</article>"
    "{cards}</main>",
    "<div>{menu}</div><main>{story}<div class='social'>{links}</div>{more}{cards}</main><div>{line}</div>",
    "<div>{links}</div><article>{story}<h2>Comments</h2>{remarks}</article><div class='widget'>{blurb}</div>",
    "<div>{menu}</div>{headline}<div class='entry'>{more}{more}</div><div>{blurb}</div><div>{links}</div>",
)
_MISLEADING_LAYOUTS = (
    "<div class='sidebar-layout'><div>{menu}</div><article>{story}</article><div class='sidebar'>{teasers}</div></div>",
    "<div class='widget'>{menu}</div><div class='widget'>{story}{more}</div><div class='widget'>{teasers}</div>",
    "<form><div>{links}</div><div>{story}{more}</div><div>{links}</div><div>{line}</div></form>",
    "<article>{headline}<div class='widget'>{more}</div><div class='widget'>{more}</div>"
    "<div class='widget'>{links}</div></article><div>{line}</div>",
    "<main>{headline}<div class='widget'>{more}</div><div class='text-widget'>{bare_story}</div></main>",
    "<div>{menu}</div><main>{story}<section id='social-history'>{more}</section>{more}</main><div>{line}</div>",
    "<div class='menu-closed'><div class='content'>{menu}</div><div>{story}{more}</div><div>{comments}</div></div>",
)
_BARE_LAYOUTS = (
    "<div>{line}</div><div>{menu}</div><div>{story}{more}</div><div>{menu}</div><div>{line}</div>",
    "<table><tr><td>{line}</td></tr><tr><td>{menu}</td><td>{story}{more}</td></tr></table>"
    "<p>{links}</p><div>{line}</div>",
    "<div>{links}</div><div>{bare_story}</div><div>{links}</div><div>{line}</div>",
    "{menu}{story}{more}<p>{links}</p><div>{line}</div>",
    "<div>{links}</div><div>{story}{more}<h3>2 replies</h3>{remarks}</div>{teasers}",
    "{story}{more}",
)
LAYOUTS = _SEMANTIC_LAYOUTS + _MISLEADING_LAYOUTS + _BARE_LAYOUTS


def strip_classes_and_ids(html: str) -> str:
    """Remove the class and id attributes from a page that uses these layouts."""
    return re.sub(r" (?:class|id)='[^']*'", "", html)


def generate_example_pages(spark: SparkSession, per_layout: int = 32) -> DataFrame:
    """Generate (``layout``, ``html``, ``main_text``) rows of varying length; every fourth has no classes or ids."""
    rng = random.Random(0)
    pages = [
        (
            layout_id,
            *_PageBuilder(rng).fill(
                layout if variant % 4 else strip_classes_and_ids(layout)
            ),
        )
        for layout_id, layout in enumerate(LAYOUTS)
        for variant in range(per_layout)
    ]
    return local_table(spark, pages, "layout int, html string, main_text string")


class _PageBuilder:
    """Fills the placeholders of one layout and records which blocks belong to the main text."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._numbers = count()
        self._story: list[str] = []
        self._marked = False

    def fill(self, layout: str) -> tuple[str, str]:
        self._marked = any(
            marker in layout for marker in ("<article>", "<main>", "'post'")
        )
        return layout.format_map(self), "\n".join(self._story)

    def __getitem__(self, placeholder: str) -> str:
        repeats = range(self._chance.randint(2, 5))
        match placeholder:
            case "story":
                return self["headline"] + self["more"]
            case "headline":
                templates = "<h1>{}</h1>", "<h2>{}</h2>", "<h1><a href='/'>{}</a></h1>"
                return self._chance.choices(templates, (6, 1, 1))[0].format(
                    self._told(1, 12)
                )
            case "brief":
                return f"{self['headline']}<p>{self._told(1, 12)}</p>"
            case "more":
                parts = "".join(self._story_part() for _ in repeats)
                return parts if self._marked else f"{parts}<p>{self._told(5, 90)}</p>"
            case "bare_story":
                return "<br><br>".join(self._told(18, 120) for _ in repeats)
            case "menu":
                return (
                    "<ul>"
                    + "".join(f"<li>{self._link(3)}</li>" for _ in repeats)
                    + "</ul>"
                )
            case "links":
                return " | ".join(self._link(3) for _ in repeats)
            case "cards":
                titles = (
                    self._chance.choice([self._link(9), self._words(2, 9)])
                    for _ in repeats[1:]
                )
                return "".join(
                    f"<article><h3>{title}</h3><p>{self._words(5, 40)}</p></article>"
                    for title in titles
                )
            case "teasers":
                return "".join(
                    f"<h3>{self._link(9)}</h3><p>{self._words(5, 50)}</p>"
                    for _ in repeats
                )
            case "comments":
                return "".join(
                    f"<div><div>{self['byline']}</div><p>{self._words(2, 60)}</p></div>"
                    for _ in repeats
                )
            case "remarks":
                return "".join(f"<p>{self._words(2, 90)}</p>" for _ in repeats)
            case "byline":
                return f"{self._link(2)} {self._words(1, 3)}"
            case "blurb":
                return self._words(4, 60)
            case "line":
                return self._words(1, 12)
        raise KeyError(placeholder)

    def _story_part(self) -> str:
        match self._chance.randrange(7 if self._marked else 4):
            case 0:
                return f"<h2>{self._told(1, 8)}</h2><p>{self._told(15, 120)}</p>"
            case 1:
                return f"<p>{self._told(15, 60)}</p><ul><li>{self._told(1, 12)}</li><li>{self._told(1, 12)}</li></ul>"
            case 2:
                return f"<p>{self._told(1, 10)}</p>"
            case 3:
                return self._with_link(15, 150)
            case 4:
                return self._with_link(1, 6)
            case 5:
                return f"<div>{self._told(1, 40)}</div>"
        return f"<table><tr><td>{self._told(1, 3)}</td><td>{self._told(1, 3)}</td></tr></table>"

    def _with_link(self, min_words: int, max_words: int) -> str:
        plain_text = self._words(min_words, max_words)
        link_text = self._words(1, 5)
        self._story.append(f"{plain_text} {link_text}")
        return f"<p>{plain_text} <a href='/'>{link_text}</a></p>"

    def _told(self, min_words: int, max_words: int) -> str:
        self._story.append(self._words(min_words, max_words))
        return self._story[-1]

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return f"block{next(self._numbers)}" + " word" * (
            self._chance.randint(min_words, max_words) - 1
        )
