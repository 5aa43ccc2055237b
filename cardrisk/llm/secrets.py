"""Find secrets in texts: known forms, and strings that are too random to be words.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other long tokens go through a battery of tests that
asks how likely an ordinary word or number would look as random:

* chi-squared: how evenly the token uses the alphabet of its encoding;
* runs: how often it switches between lower case, upper case and digits;
* serial correlation: how little each character tells about the next.

Each statistic is compared with what ordinary text of the same length gives, so
short tokens must be far more even than long ones. Over the whole corpus the
Benjamini-Hochberg rule, applied per class of tokens, bounds the share of ordinary
tokens among those reported. It needs only a histogram of the p-values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.spans import let, match_spans, parts

_NAMED = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = f"{_NAMED}({_VALUE}+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Any of the three with its least length.
_KNOWN = f"{_NAMED}{_VALUE}{{6,}}|AKIA[A-Z0-9]{{16,}}|{HEX}"
KINDS = ("assign", "access", "hex", "random")
#: Tokens the tests judge: 12 or more characters of an encoding.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
_MAX_LENGTH_CLASS = 24
_BINS_PER_UNIT, _MAX_BIN = 4, 160
#: Encodings: alphabet size, and the sum of squared letter shares in ordinary words or numbers written in it.
_ENCODINGS = {"hex": (16, 0.10), "base32": (36, 0.065), "base64": (64, 0.065)}


def _spans(text: Column, pattern: str) -> Column:
    return match_spans(parts(text, pattern))


def _ordered(spans: Column, kind: str) -> Column:
    """Spans with the place of their kind in the order of ``KINDS``; none for null."""
    return F.coalesce(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"))),
                      F.array().cast("array<struct<start:bigint,order:int,end:bigint>>"))


def _upper_tail(z: Column) -> Column:
    """-log10 of the chance that a normal variable is above ``z`` (0.3 and more for z from 0 on)."""
    t = F.greatest(z, F.lit(0.0))
    return (t * t / 2 + F.log(t * 2.5066 + 2 * F.exp(-t))) / 2.302585


def _randomness(token: Column) -> Column:
    """-log10 p of the test battery for one token; high for random strings. The time grows with the token's length."""
    n = F.length(token).cast("double")

    def by_encoding(item: int) -> Column:
        return (F.when(token.rlike("^[0-9a-fA-F]+$"), _ENCODINGS["hex"][item])
                .when(token.rlike("^[0-9a-z]+$") | token.rlike("^[0-9A-Z]+$"), _ENCODINGS["base32"][item])
                .otherwise(_ENCODINGS["base64"][item])).cast("double")

    def unevenness(k: Column, squares: Column, pairs: Column) -> Column:
        excess = n * (k * squares - 1)
        return ((k - 1) + excess - (k * pairs / n - n)) / F.sqrt(2 * (k - 1) + 4 * excess)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def serial(codes: Column) -> Column:
        def correlated(deviations: Column) -> Column:
            spread = total(F.transform(deviations, lambda x: x * x))
            lagged = total(F.zip_with(F.slice(deviations, F.lit(1), F.size(deviations) - 1), F.slice(deviations, F.lit(2), F.size(deviations) - 1),
                                      lambda x, y: x * y))
            return let(spread, lambda s: F.when(s > 0, lagged / s).otherwise(1.0))

        # Ordinary tokens are made of stretches of one kind of character, which correlate at about 0.5.
        centred = let(total(codes) / n, lambda mean: F.transform(codes, lambda x: x - mean))
        return (0.5 - F.abs(let(centred, correlated))) * F.sqrt(n)

    def battery(chars: Column) -> Column:
        pairs = total(F.transform(F.array_distinct(chars), lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
        return (unevenness(by_encoding(0), by_encoding(1), pairs) + often
                + let(F.transform(chars, lambda c: F.ascii(c).cast("double")), serial)) / F.sqrt(F.lit(3.0))

    kinds = F.translate(token, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    switches = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")).cast("double") - 1
    often = (switches - 0.1 * n) / F.sqrt(0.09 * n)
    return let(let(F.split(token, ""), battery), _upper_tail)


def _token_class(token: Column) -> Column:
    """Class of length. Tokens without a digit have classes of their own: most are long words, whose
    number would raise the limit for the others."""
    length = F.least(F.floor(F.log2(F.length(token).cast("double")) * 2), F.lit(_MAX_LENGTH_CLASS)).cast("int")
    return length + F.when(token.rlike("[0-9]"), 0).otherwise(_MAX_LENGTH_CLASS + 1)


def _known_spans(text: Column) -> Column:
    """Spans of the known forms, sorted by start, then kind."""
    # A cheap look for each form first: most texts have none.
    lower = F.lower(text)
    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    kind = {
        "assign": F.when(named & text.rlike(ASSIGN), F.filter(_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], "^" + ASSIGN, 1)) >= 6)),
        "access": F.when(text.contains("AKIA"), F.filter(_spans(text, ACCESS), lambda s: F.length(s["match"]) >= 20)),
        "hex": F.when(text.rlike(HEX), _spans(text, HEX)),
    }
    return F.array_sort(F.concat(*[_ordered(spans, name) for name, spans in kind.items()]))


def _without_known(text: Column, known: Column) -> Column:
    """The text with blanks in place of the known forms, so that tokens keep their places."""
    pieces = parts(text, _KNOWN)
    blanked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.repeat(F.lit(" "), F.length(p))).otherwise(p))
    return F.when(F.size(known) > 0, F.array_join(blanked, "")).otherwise(text)


def discovery_limits(docs: DataFrame, false_share: float) -> dict[int, float]:
    """Per class of tokens, the least ``strength`` that keeps ordinary tokens within ``false_share`` of
    those reported. The histogram that is gathered has a fixed number of bins, whatever the input."""
    text = F.coalesce(F.col("text"), F.lit(""))
    token = docs.select(F.explode(F.regexp_extract_all(_without_known(text, _known_spans(text)), F.lit(TOKEN), F.lit(0))).alias("token")).select(
        _token_class(F.col("token")).alias("class"),
        F.least(F.floor(_randomness(F.col("token")) * _BINS_PER_UNIT), F.lit(_MAX_BIN)).cast("int").alias("bin"))
    bins: dict[int, dict[int, int]] = {}
    for r in token.groupBy("class", "bin").count().collect():
        bins.setdefault(r["class"], {})[r["bin"]] = r["count"]
    limits = {}
    for token_class, counts in bins.items():
        total, above = sum(counts.values()), 0
        for b in sorted(counts, reverse=True):
            above += counts[b]
            if 10 ** (-b / _BINS_PER_UNIT) <= false_share * above / total:
                limits[token_class] = b / _BINS_PER_UNIT
    return limits


def find_secrets(docs: DataFrame, false_share: float = 0.001, limits: Mapping[int, float] | None = None) -> DataFrame:
    """Add ``secrets`` to every row: spans sorted by start, then kind, each with ``kind``, ``start``
    and ``end`` (code points from 0, end exclusive).

    Null and empty texts have none. An existing column ``secrets`` is replaced; all others stay as they
    are. ``limits`` may carry the result of ``discovery_limits`` for another corpus.
    """
    limits = discovery_limits(docs, false_share) if limits is None else limits
    text = F.coalesce(F.col("text"), F.lit(""))
    least = F.create_map(*[F.lit(x) for pair in {-1: 0.0, **limits}.items() for x in (int(pair[0]), float(pair[1]))])

    def passes(token: Column) -> Column:
        return F.coalesce(_randomness(token) >= F.try_element_at(least, _token_class(token)), F.lit(False))

    def random(rest: Column) -> Column:
        """Spans of the tokens that pass the tests; few texts have any, and only there places are needed."""
        any_passes = F.exists(F.regexp_extract_all(rest, F.lit(TOKEN), F.lit(0)), passes)
        return _ordered(F.when(any_passes, F.filter(_spans(rest, TOKEN), lambda t: passes(t["match"]))), "random")

    names = F.array(*[F.lit(k) for k in KINDS])
    return docs.withColumn("secrets", F.transform(
        let(_known_spans(text), lambda known: F.array_sort(F.concat(known, let(_without_known(text, known), random)))), lambda s: F.struct(
            F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mask`` in ``text``. Overlapping spans become one mask."""
    spans = F.col("secrets")
    # A span that begins inside an earlier one is merged into it.
    merged = F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] < F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    docs = docs.withColumn("_merged", merged)
    starts = F.concat(F.transform("_merged", lambda s: s["start"]), F.array(F.length("text").cast("long")))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("_merged", lambda s: s["end"]))
    kept = F.zip_with(ends, starts, lambda e, s: F.substring(F.col("text"), (e + 1).cast("int"), (s - e).cast("int")))
    return docs.withColumn("text", F.when(F.size("_merged") > 0, F.array_join(kept, mask)).otherwise(F.col("text"))).drop("_merged")


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
