"""Secrets in texts: those that show themselves, and weak ones that other parts of a credential give away.

A password assignment, an access key id or a long hexadecimal string counts wherever it stands. A
user name, an opaque token or an endpoint means little alone. It is reported only where the
complementary parts of a credential stand close to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.session import stored


@dataclass(frozen=True)
class Part:
    """A kind of text that may belong to a credential; ``value`` is the group whose length counts."""

    name: str
    pattern: str
    min_chars: int = 1
    value: int = 0


#: Parts that are secrets by themselves.
STRONG = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    # No match of the shorter patterns AKIA[A-Z0-9]+ and [0-9a-f]+ that is long enough gets lost this way.
    Part("access", r"AKIA[A-Z0-9]{12,}"),
    Part("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Parts that count only together with others.
USER = Part("user", r"""(?i)(?:user(?:_?name)?|login|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""")
OPAQUE = Part("opaque", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}")
ENDPOINT = Part("endpoint", r"""(?<![A-Za-z])[A-Za-z]{2,12}://[^\x20\x09-\x0D"'<>]+|(?i:host|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""")
PARTS = (*STRONG, USER, OPAQUE, ENDPOINT)
#: Code points around a part in which others count as standing with it.
REACH = 200


def _found(text: Column, part: Part) -> Column:
    """Matches of ``part`` in order: code points since the match before, own length, and whether it is long enough."""
    def measured(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, part.pattern, part.value) if part.value else match
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"),
                        (F.length(value) >= part.min_chars).alias("counts"))

    return F.zip_with(F.split(text, part.pattern, -1), F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)), measured)


def _spans(found: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of every match that is long enough; ``kind`` is its place in ``PARTS``."""
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(p.name).alias("matches")) for i, p in enumerate(PARTS)])
    matches = found.select("row", F.explode(kinds).alias("of")).select(
        "row", "of.kind", F.posexplode("of.matches").alias("place", "match")).where("match.size IS NOT NULL")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap").cast("long") + F.col("match.size")).over(so_far)
    return matches.withColumn("end", end).where("match.counts").select(
        "row", "kind", (F.col("end") - F.col("match.size")).alias("start"), "end")


def _beside(spans: DataFrame, parts: DataFrame, reach: int, how: str = "left_semi") -> DataFrame:
    """``spans`` that begin inside one of ``parts`` or up to ``reach`` code points from it (``left_anti``: the others).

    An interval join: scopes are cut at fixed cells of the text, so a text full of parts is
    spread over as many keys as it has cells, and no pairs are formed.
    """
    cell = max(reach, 100)
    scopes = parts.select(F.col("row").alias("in_row"), (F.col("start") - reach).alias("low"), (F.col("end") + reach).alias("high"))
    scopes = scopes.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    return spans.join(scopes, (F.col("row") == F.col("in_row")) & (F.floor(F.col("start") / cell) == F.col("cell"))
                      & (F.col("start") >= F.col("low")) & (F.col("start") < F.col("high")), how)


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak parts of ``spans`` whose complementary parts stand beside them."""
    def of(*names: str) -> DataFrame:
        return spans.where(F.col("kind").isin([i for i, p in enumerate(PARTS) if p.name in names]))

    opaque = _beside(of("opaque"), of("assign", "access", "hex", "user", "endpoint"), 0, "left_anti")
    names, secrets = of("access", "user"), of("assign", "hex").union(opaque)
    return reduce(DataFrame.union, [
        _beside(of("user"), secrets, reach),
        _beside(opaque, names, reach),
        _beside(_beside(of("endpoint"), names, reach), secrets, reach)])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Where each text holds secrets.

    ``assign``, ``access`` and ``hex`` spans are leftmost matches of their patterns and count
    always. Three weak kinds are linked to what stands up to ``reach`` code points from them:
    a ``user`` name needs a secret, an ``opaque`` token needs a name or access id and must not
    lie in another part, an ``endpoint`` needs both.

    Returns one row per input row: ``doc_id``, ``spans`` (an array of ``start, kind, end, name``
    in code points, the end excluded, ordered by start and kind; ``kind`` below 3 is strong).
    NULL and empty texts hold none. Rows are told apart by a number of their own, so ids may be
    NULL or repeat. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"),
                        *[_found(text, p).alias(p.name) for p in (*STRONG, USER)])
    # Without a name of any kind no token or endpoint can be linked; such texts aren't searched for them.
    named = (F.size("access") > 1) | (F.size("user") > 1)
    found = stored(texts.select("row", "doc_id", *[p.name for p in (*STRONG, USER)],
                                *[F.when(named, _found(F.col("text"), p)).alias(p.name) for p in (OPAQUE, ENDPOINT)]),
                   "credential-parts")
    spans = stored(_spans(found), "credential-spans")
    reported = spans.where(F.col("kind") < len(STRONG)).union(_linked(spans, reach))
    name = F.element_at(F.array(*[F.lit(p.name) for p in PARTS]), F.col("kind") + 1)
    per_row = reported.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", name.alias("name")))).alias("spans"))
    return found.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(per_row.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``name:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
