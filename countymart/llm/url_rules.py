"""Allow and block rules for page addresses.

A rule names a host (and so all its subdomains) and the start of a path. Rules are
indexed by their rarest literal token: a host label or a whole path segment. The
tokens of a url fetch the few rules that could fit, and only those run their regular
expression. Everything is a column expression, so judging is one scan without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_ENTRY = "struct<size:int,name:string,verdict:string,pattern:string>"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return r"^([^/]*\.)?" + "".join(re.sub(r"([^\w])", r"\\\1", part) for part in (self.host, self.path))

    @property
    def tokens(self) -> list[str]:
        """Literals that every fitting url holds whole; the path's last piece may go on in the url."""
        return self.host.split(".") + ["/" + part for part in self.path.split("/")[1:-1]]


def url_host(url: Column) -> Column:
    """After the first `://`, up to `/`, `?`, `#` or the end; empty without `://`. Only A-Z are lower-cased."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host, up to `?`, `#` or the end."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


def _url_tokens(host: Column, path: Column) -> Column:
    segments = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("/"), part))
    return F.array_distinct(F.concat(F.split(host, r"\."), segments))


def token_counts(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> dict[str, int]:
    """In how many urls each token of the rules stands: as many rows as the rules have tokens."""
    known = F.array(*[F.lit(t) for t in sorted({t for r in rules for t in r.tokens})]).cast("array<string>")
    held = F.array_intersect(_url_tokens(url_host(F.col(url)), url_path(F.col(url))), known)
    return {r["token"]: r["count"] for r in urls.select(F.explode(held).alias("token")).groupBy("token").count().collect()}


def _index(rules: Sequence[Rule], counts: dict[str, int]) -> Column:
    """Rules in buckets by the checksum of their rarest token, as one constant."""
    buckets: list[list[Column]] = [[] for _ in range(max(1, 2 * len(rules)))]
    for r in sorted(set(rules), key=lambda r: r.name):
        rarest = min(r.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        entry = F.struct(*[F.lit(v) for v in (len(r.name), r.name, r.verdict, r.pattern)])
        buckets[zlib.crc32(rarest.encode()) % len(buckets)].append(entry)
    return F.array(*[F.array(*b).cast(f"array<{_ENTRY}>") for b in buckets])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict`.

    The fitting rule with the longest name wins. Without one, `rule` is NULL and the
    verdict is `default`. A NULL url or one without `://` has an empty host and path and
    fits no rule. Repeated rows are judged alike; an empty table gives an empty result.
    Columns of `pages` that have one of the four names are replaced.
    """
    index = _index(rules, token_counts(pages, rules, url) if rules else {})
    size = max(1, 2 * len(rules))
    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    address = F.concat("host", "path")
    fetched = F.flatten(
        F.transform(
            F.array_distinct(
                F.transform(_url_tokens(F.col("host"), F.col("path")), lambda t: (F.crc32(F.encode(t, "utf-8")) % size).cast("int"))
            ),
            lambda bucket: F.get(index, bucket),
        )
    )
    best = F.array_max(F.filter(fetched, lambda r: F.regexp_like(address, r["pattern"])))
    return (
        named.withColumn("rule", best)
        .withColumn("verdict", F.coalesce(F.col("rule.verdict"), F.lit(default)))
        .withColumn("rule", F.col("rule.name"))
    )
