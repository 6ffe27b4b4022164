"""Allow and block rules for urls, applied by a sort-merge range join.

With its labels reversed (``www.example.net`` as ``net.example.www.``) a host sorts
next to its parent domains, and all hosts that a rule covers form one interval:
the keys that start with the rule's. Pages and rules are sorted together, and one
sweep meets each rule before the pages it covers. It keeps the rules whose
interval is still open on a stack, nested domains above their parents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_rows

LAST = "\U0010ffff"  # sorts after every key that continues
SAMPLE_PER_PARTITION = 64
CELLS_PER_PARTITION = 4
DEALT = {
    "cell": "int",
    "place": "string",
    "is_page": "boolean",
    "page_id": "long",
    "host": "string",
    "path": "string",
    "verdict": "string",
}
JUDGED = {"page_id": "long", "host": "string", "path": "string", "rule": "string", "verdict": "string"}


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path). The host follows the first ``://`` and has A-Z in lower case; the
    path goes on to the query or fragment. Both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from the top level down, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


class OpenRules:
    """The stack of rules whose interval holds the current place."""

    def __init__(self) -> None:
        self.levels: list[tuple[str, str, dict[str, str]]] = []  # (key, host, verdict by path)

    def close_before(self, place: str) -> None:
        while self.levels and not place.startswith(self.levels[-1][0]):
            self.levels.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self.close_before(key)
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, host, {}))
        paths = self.levels[-1][2]
        paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict

    def longest(self, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that ``path`` continues; of equals the nearest host's."""
        best = None
        for _, host, paths in self.levels:
            for length in sorted({len(p) for p in paths}, reverse=True):
                verdict = paths.get(path[:length]) if length <= len(path) else None
                if verdict:
                    if best is None or len(host) + length >= len(best[0]):
                        best = (host + path[:length], verdict)
                    break
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, the deciding rule and the verdict for every row of ``pages``.

    ``pages`` has page_id and url, ``rules`` host, path and verdict (allow or block). A
    rule covers its host and all subdomains where the path starts with its own; the
    longest rule decides, ``default`` if there is none. The same rule given both
    verdicts blocks. Null urls have an empty host and path; repeated rows are all
    judged; rules with a null host are left out; other columns are ignored.

    The sorted order is cut into cells at sampled places, finer than hosts, so a hot
    host or url is shared out. A rule goes to each cell that its interval meets.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parts.withColumn("place", F.concat_ws(" ", host_key(F.col("host")), "path", F.xxhash64("page_id")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = places.select("place", F.xxhash64("page_id", "path").alias("draw")).orderBy("draw", "place")
    drawn = sorted(r["place"] for r in sample.limit(SAMPLE_PER_PARTITION * partitions).select("place").collect())
    step = max(1, len(drawn) // (CELLS_PER_PARTITION * partitions))
    cuts = spark.sparkContext.broadcast(sorted(set(drawn[step::step])))

    def deal_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, host, path, place in rows:
            yield bisect_right(cuts.value, place), place, True, page_id, host, path, None

    def deal_rules(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, path, verdict, key in rows:
            for cell in range(bisect_right(cuts.value, key), bisect_right(cuts.value, key + LAST) + 1):
                yield cell, key, False, None, host, path, verdict

    keyed = rules.where("host is not null").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict", host_key(F.col("host")).alias("key")
    )
    dealt = map_rows(places, deal_pages, DEALT).unionByName(map_rows(keyed, deal_rules, DEALT))

    def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
        cell, open_rules = None, OpenRules()
        for here, place, is_page, page_id, host, path, verdict in rows:
            if here != cell:
                cell, open_rules = here, OpenRules()
            if is_page:
                open_rules.close_before(place)
                yield page_id, host, path, *(open_rules.longest(path) or (None, default))
            else:
                open_rules.add(place, host, path, verdict)

    ordered = dealt.repartition(partitions, "cell").sortWithinPartitions("cell", "place", "is_page")
    return map_rows(ordered, sweep, JUDGED)
