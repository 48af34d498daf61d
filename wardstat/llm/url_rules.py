"""Match URLs against allowlists and blocklists of any size.

A URL is never compared with every rule. Its host and parent domains are looked up, and for each domain
only the path prefixes with the same length as one of that domain's rule paths are checked.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.rows import get_unused_column_name, with_struct_fields
from wardstat.operators.joins import get_max_broadcast_rows, local_table, salted_join
from wardstat.session import scratch_table, broadcast_with_code

_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def with_longest_rule(
    urls: DataFrame, rules: DataFrame | Sequence[UrlRule]
) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path`` and its ``verdict``, or nulls if none matches.

    Ties go to the longer host, then to the block rule. A rules DataFrame must have the fields of ``UrlRule``,
    and rows containing a null are ignored. Up to ``spark.wardstat.broadcastRows`` rules are broadcast to
    avoid a shuffle. Larger rule sets are joined.
    """
    spark = urls.sparkSession
    if not isinstance(rules, DataFrame):
        rules = local_table(spark, rules, "verdict string, host string, path string")
    rules = rules.select(*UrlRule._fields).dropna()
    head = rules.limit(get_max_broadcast_rows(spark) + 1).toArrow()
    if head.num_rows > get_max_broadcast_rows(spark):
        return _join_rules(urls, rules)
    index = broadcast_with_code(spark, _RuleIndex(zip(*head.to_pydict().values())))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(index.value.longest, hosts.to_pylist(), paths.to_pylist()),
            _RULE_MATCH_TYPE,
        )

    return with_struct_fields(
        urls, F.arrow_udf(match_rules, "rule string, verdict string")("host", "path")
    )


class _RuleIndex:
    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._verdicts = {
            (host, path): verdict for verdict, host, path in sorted(rules)
        }
        self._path_lengths = defaultdict(set)
        for host, path in self._verdicts:
            self._path_lengths[host].add(len(path))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._path_lengths), default=0
        )

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            (domain, path[:length])
            for domain in domains
            for length in self._path_lengths.get(domain, ())
        )
        best_match = max(
            filter(self._verdicts.__contains__, candidates),
            key=lambda rule: sum(map(len, rule)),
            default=None,
        )
        return (
            ("".join(best_match), self._verdicts[best_match])
            if best_match
            else (None, None)
        )


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by join. They are materialised with one row per join key so Spark can split skewed domains."""
    verdicts = scratch_table(
        rules.groupBy("host", "path")
        .agg(F.max("verdict"))
        .toDF("domain", "start", "verdict")
    )
    prefix_lengths = scratch_table(
        verdicts.groupBy("domain").agg(F.expr("collect_set(length(start)) AS lengths"))
    )
    (max_labels,) = prefix_lengths.selectExpr("max(size(split(domain, '[.]')))").first()
    domains_expr = f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
    best_match_expr = "max(struct(length(domain || start), length(domain), domain || start AS rule, verdict))"
    matches = (
        urls.groupBy("host", "path")
        .agg(F.count("*").alias("n"))
        .withColumn("domain", F.expr(f"explode(array_distinct({domains_expr}))"))
        .join(prefix_lengths.hint("merge"), "domain")
        .selectExpr(
            "host",
            "path",
            "n",
            "domain",
            "explode(transform(lengths, size -> left(path, size))) AS start",
        )
        .join(verdicts.hint("merge"), ["domain", "start"])
        .groupBy("host", "path", "n")
        .agg(F.expr(f"{best_match_expr} AS best"))
    )
    join_key = get_unused_column_name(urls)
    url_struct = F.struct("host", "path")
    keyed_urls = urls.drop("rule", "verdict").withColumn(join_key, url_struct)
    count_column = get_unused_column_name(keyed_urls)
    keyed_matches = matches.select(
        url_struct.alias(join_key),
        F.col("n").alias(count_column),
        "best.rule",
        "best.verdict",
    )
    return salted_join(
        keyed_urls, keyed_matches, [join_key], count_column, "left"
    ).drop(join_key, count_column)
