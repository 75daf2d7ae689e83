"""URL filter: listed rules first, then rules mined from labelled URLs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import unused
from farebox.llm.text import ascii_lower, or_empty

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest of the few listed rules that fits, as a struct of name and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``h:``) and path words (``p:``) of a URL."""
    named = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    words = F.transform(F.split(path, r"[^\p{L}\p{N}_-]+"), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.filter(F.concat(named, words), lambda x: F.length(x) > 2))


def mine_rules(labelled: DataFrame, *, min_support: float = 0.005, min_confidence: float = 0.8) -> list[dict]:
    """Mine token combinations that foretell a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. A combination becomes a rule
    when at least ``min_support`` of the URLs hold it with the verdict and at
    least ``min_confidence`` of the URLs that hold it have the verdict; one that
    only adds tokens to an equally sure rule is left out.

    All tokens of a URL count. Those that the very same URLs hold, as the parts
    of a long common path do, are mined as one and give a rule each, since a
    combination of them is no surer than one alone. The work grows with the
    combinations of frequent tokens that occur apart as well as together.
    """
    urls = labelled.count()
    if not urls:
        return []
    held = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(20,0)").alias("url"))
    frequent = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls")).where(F.col("n") >= min_support * urls)
    together: dict[tuple, list[str]] = {}
    for row in frequent.orderBy("token").collect():
        together.setdefault((row.n, row.urls), []).append(row.token)
    alike = {tokens[0]: tokens for tokens in together.values()}
    baskets = labelled.select(F.concat(F.filter("tokens", lambda t: t.isin(*alike)), F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = model.associationRules.where(F.element_at("consequent", 1).startswith("="))
    rows = mined.select(F.sort_array("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 2, 9).alias("verdict"), "confidence", "support").collect()
    kept: list[dict] = []
    for row in sorted(rows, key=lambda r: (len(r.tokens), r.tokens, r.verdict)):
        if not any(k["verdict"] == row.verdict and k["confidence"] >= row.confidence and set(k["tokens"]) <= set(row.tokens) for k in kept):
            kept.append(row.asDict())
    return [rule | {"tokens": sorted(tokens)} for rule in kept for tokens in product(*(alike[t] for t in rule["tokens"]))]


def mined_verdict(tokens: Column, rules: Sequence[dict]) -> Column:
    """Verdict of the surest mined rule whose tokens the URL holds; null when none fits.

    The rules are looked up by an inverted index from token to rules. Each rule
    is listed under its last token, so only rules that share it are compared.
    """
    index: dict[str, list[dict]] = {}
    for rule in rules:
        index.setdefault(rule["tokens"][-1], []).append(rule)
    kind = "map<string,array<struct<confidence:double,support:double,verdict:string,tokens:array<string>>>>"
    by_token = F.from_json(F.lit(json.dumps(index)), kind)
    listed = F.flatten(F.filter(F.transform(tokens, lambda t: by_token[t]), lambda r: r.isNotNull()))
    fitting = F.filter(listed, lambda r: F.forall(r["tokens"], lambda t: F.array_contains(tokens, t)))
    return F.array_max(fitting)["verdict"]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A listed rule that fits decides. The URLs decided this way are the labelled
    examples from which token combinations are mined, and the mined rules judge
    the rest; a URL that none fits gets ``default``. ``verdict_by`` names what
    decided: ``listed``, ``mined`` or ``default``.

    A null URL or one without ``://`` has an empty host and path and gets the
    default. Columns of ``pages`` that have one of the added names are replaced.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = pages.withColumns({"host": host, "path": path})
    by_list, by_mining = unused(urls, "_listed"), unused(urls, "_mined")
    urls = urls.withColumn(by_list, listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.col(by_list)
    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = urls.where(listed.isNotNull()).select(tokens.alias("tokens"), listed["verdict"].alias("verdict"))
    judged = urls.withColumn(by_mining, F.when(listed.isNull(), mined_verdict(tokens, mine_rules(labelled))))
    mined = F.col(by_mining)
    return judged.withColumns(
        {
            "rule": listed["rule"],
            "verdict": F.coalesce(listed["verdict"], mined, F.lit(default)),
            "verdict_by": F.when(listed.isNotNull(), "listed").when(mined.isNotNull(), "mined").otherwise("default"),
        }
    ).drop(by_list, by_mining)
