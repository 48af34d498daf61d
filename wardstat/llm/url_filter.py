"""Classify pages by URL, using explicit rules first and a weighted vocabulary as the fallback."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.rows import with_struct_fields
from wardstat.llm.texts import text_or_empty
from wardstat.llm.url_rules import UrlRule, with_longest_rule

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM_MATCH_TYPE = pa.struct(
    [
        ("strict_terms", pa.list_(pa.string())),
        ("soft_terms", pa.list_(pa.string())),
        ("soft_score", "f8"),
    ]
)


@dataclass(frozen=True)
class UrlVocabulary:
    """Strict terms that block a URL on their own, and weighted soft terms that block only in combination."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_score: float = 1.5


# Terms typical of adult, gambling, pharmacy spam, piracy, advertising and link-farm sites. Common
# words have half weight, so two of them are not enough to block a URL.
SPAM_VOCABULARY = UrlVocabulary(
    strict=(
        "camgirls",
        "casino",
        "casinos",
        "cialis",
        "hentai",
        "keygen",
        "porn",
        "porno",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        **dict.fromkeys(
            ("adult", "escort", "escorts", "nude", "sex", "sexy", "webcam"), 1.0
        ),
        **dict.fromkeys(
            (
                "bet",
                "bets",
                "betting",
                "gambling",
                "jackpot",
                "poker",
                "roulette",
                "slots",
            ),
            1.0,
        ),
        **dict.fromkeys(
            ("crack", "payday", "pharmacy", "pills", "replica", "torrent"), 1.0
        ),
        **dict.fromkeys(
            ("ads", "adserver", "backlinks", "popunder", "spam", "tracker"), 1.0
        ),
        **dict.fromkeys(
            (
                "bonus",
                "cash",
                "cheap",
                "dating",
                "farm",
                "free",
                "hot",
                "loans",
                "track",
                "win",
                "x",
            ),
            0.5,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = SPAM_VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` column (``allow`` or ``block``) and the columns that explain it.

    * ``host`` follows the first ``://``, with ASCII letters lowercased, and ``path`` follows the host.
      Both are empty if the URL is null or has no ``://``.
    * ``rule`` is the longest matching rule, or null. ``rules`` may be a table of any size; see ``url_rules``.
    * ``strict_terms`` and ``soft_terms`` are the distinct terms found anywhere in the percent-decoded URL.
      Matches are case-insensitive and must not be adjacent to a letter. ``soft_score`` sums the soft weights.

    A matching rule takes precedence. Otherwise a URL is blocked if it has a strict term, or if its soft terms
    meet both the count and score thresholds. Null and empty URLs are allowed, and rows are not deduplicated.
    """
    url = text_or_empty(url_column)

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(vocabulary)
        for urls in batches:
            yield pa.array(
                [matcher.hits(url) for url in urls.to_pylist()], _TERM_MATCH_TYPE
            )

    url_parts = F.struct(
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    term_matches = F.arrow_udf(
        match_terms,
        "strict_terms array<string>, soft_terms array<string>, soft_score double",
    )(url)
    annotated = with_longest_rule(
        with_struct_fields(with_struct_fields(pages, term_matches), url_parts), rules
    )
    is_blocked_by_terms = (F.size("strict_terms") > 0) | (
        (F.size("soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("soft_score") >= vocabulary.min_soft_score)
    )
    return annotated.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(is_blocked_by_terms, "block").otherwise("allow")),
    )


class _TermMatcher:
    """Aho-Corasick matcher that finds all vocabulary terms in a single scan of a URL."""

    def __init__(self, vocabulary: UrlVocabulary):
        self._strict = {term.lower() for term in vocabulary.strict}
        self._weights = {
            term.lower(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def hits(self, url: str) -> tuple[list[str], list[str], float]:
        padded = f" {unquote(url).lower()} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        terms = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        soft_terms = sorted(terms - self._strict)
        return (
            sorted(terms & self._strict),
            soft_terms,
            sum(self._weights[term] for term in soft_terms),
        )
