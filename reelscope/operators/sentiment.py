"""Lexicon sentiment scoring of review texts.

A review's tokens are looked up in a sentiment lexicon of words (with a
valence), boosters and dampeners (with a signed increment) and negations.
Each word's valence is adjusted by its context:

* an all-caps Latin word in a text that also has lower-case letters moves
  0.733 away from zero;
* each booster or dampener among the three previous tokens adds its
  increment, scaled by 1, 0.95 and 0.9 for distances 1, 2 and 3, in the
  direction of the word's valence;
* a negation among the three previous tokens multiplies it by -0.74;
* when a token "but" occurs, words before the first one count half and
  words after it one and a half.

The adjusted valences are summed; a non-zero sum moves 0.292 away from zero
per "!" (at most four).  ``compound = round(S / sqrt(S^2 + 15), 4)`` and a
text without lexicon words scores 0.

A lexicon of up to ``LOOKUP_ENTRIES`` entries reaches every task as one value, a
hash table of small maps, so every review is scored inside its own row with
Spark's higher-order functions: no explode, no shuffle and no join back,
however large or skewed the review table is.  A larger lexicon stays a table: the
distinct words of the distinct texts are joined with it, and Spark picks the kind
of join by size.  Streams always use the lookup value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.parsing import classify_compound
from reelscope.functions.text import tokenize

# Constants of the scoring rule.
CAPS_INCREMENT = 0.733
BOOSTER_SCALES = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0

# Largest lexicon that is handed to every task; about 10 MB.
LOOKUP_ENTRIES = 100_000

# Lexicon entries are looked up in one of this many small maps, picked by the token's hash.
LOOKUP_MAPS = 1024

_LATIN_START = r"^[A-Za-zÀ-ÖØ-öø-ɏ]"


def _lookup_map(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(LOOKUP_MAPS))


def lexicon_entry(lookup: str, token: Column) -> Column:
    """Entry of a lower-cased token in the lookup column, or null."""
    return F.try_element_at(F.get(lookup, _lookup_map(token)), token)


def _entries(lexicon: DataFrame) -> DataFrame:
    """``token, entry``: of rows that share a lower-cased token, the one with the least valence and role counts."""
    return lexicon.where(F.col("token").isNotNull()).groupBy(F.lower("token").alias("token")).agg(
        F.min(F.struct("valence", "role")).alias("entry"))


def lexicon_lookup(lexicon: DataFrame) -> Column:
    """The lexicon as an array of maps ``token -> (valence, role)``, one value for the whole query.

    Spark works it out from the table when the query runs.
    """
    maps = _entries(lexicon).groupBy(_lookup_map(F.col("token")).alias("at")).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "entry"))).alias("entries"))
    every = lexicon.sparkSession.range(LOOKUP_MAPS).select(F.col("id").cast("int").alias("at")).join(maps, "at", "left")
    ordered = every.agg(F.array_sort(F.collect_list(F.struct("at", "entries")), lambda x, y: x["at"] - y["at"]).alias("maps"))
    return ordered.select("maps.entries").scalar()


def with_lexicon_entries(df: DataFrame, tokens: str, lexicon: DataFrame, entries: str = "__ent") -> DataFrame:
    """Add the lexicon entry (or null) of every token in the array column ``tokens``."""
    if df.isStreaming or lexicon.limit(LOOKUP_ENTRIES + 1).count() <= LOOKUP_ENTRIES:
        return df.withColumn("__lex", lexicon_lookup(lexicon)).withColumn(
            entries, F.transform(tokens, lambda t: lexicon_entry("__lex", F.lower(t)))).drop("__lex")
    # Two hashes stand for a text, so its words cross the network once.
    keys = {"__k1": F.xxhash64(tokens), "__k2": F.xxhash64(F.lit(1), tokens)}
    texts = df.withColumns(keys).select(*keys, tokens).dropDuplicates([*keys])
    words = texts.select(*keys, F.explode(F.array_distinct(F.transform(tokens, F.lower))).alias("token"))
    found = words.join(_entries(lexicon), "token").groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "entry"))).alias("__map"))
    return df.withColumns(keys).join(found, [*keys], "left").withColumn(
        entries, F.transform(tokens, lambda t: F.try_element_at("__map", F.lower(t)))).drop("__map", *keys)


def score_texts(df: DataFrame, text_col: str, lexicon: DataFrame,
                compound_col: str = "compound", label_col: str = "sentiment") -> DataFrame:
    """Add ``compound`` and a three-way label for ``text_col`` (null text is '')."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    toks = F.col("__tok")
    with_tokens = with_lexicon_entries(df.withColumn("__tok", tokenize(text)), "__tok", lexicon)
    ent = F.col("__ent")
    has_lower = text.rlike(r"\p{Ll}")
    # Position (1-based) of the first "but", 0 when there is none; most texts
    # have none, which a plain text search settles without a pass over tokens.
    first_but = F.when(text.rlike("(?i)but"), F.array_position(F.transform(toks, lambda t: F.lower(t)), "but")
                       ).otherwise(F.lit(0))
    with_tokens = with_tokens.withColumn("__has_lower", has_lower).withColumn("__first_but", first_but)
    has_lower, first_but = F.col("__has_lower"), F.col("__first_but")

    def valence(t, i):
        # Only lexicon words reach the look-back below (the CASE value is lazy).
        e = F.get(ent, i)
        base = e["valence"]
        sign = F.signum(base)
        caps = has_lower & t.rlike(_LATIN_START) & (F.upper(t) == t) & (F.lower(t) != t)
        v = base + F.when(caps, sign * CAPS_INCREMENT).otherwise(0.0)
        boost = F.lit(0.0)
        negated = F.lit(False)
        for k, scale in enumerate(BOOSTER_SCALES, start=1):
            p = F.get(ent, i - k)
            boost = boost + F.when(p["role"].isin("booster", "dampener"), p["valence"] * scale).otherwise(0.0)
            negated = negated | F.coalesce(p["role"] == "negation", F.lit(False))
        v = v + boost * sign
        v = F.when(negated, v * NEGATION_FACTOR).otherwise(v)
        pos = i + 1
        v = (F.when((first_but > 0) & (pos < first_but), v * BEFORE_BUT)
             .when((first_but > 0) & (pos > first_but), v * AFTER_BUT)
             .otherwise(v))
        return F.when(e["role"] == "word", v)

    scored = with_tokens.withColumn("__val", F.transform(toks, valence))
    vals = F.col("__val")
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    n_words = F.aggregate(vals, F.lit(0), lambda acc, x: acc + F.when(x.isNotNull(), 1).otherwise(0))
    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS))
    # Each intermediate is its own column so the token passes run once per row.
    scored = scored.withColumn("__sum", total).withColumn("__n", n_words)
    raw = F.col("__sum")
    scored = scored.withColumn(
        "__s", F.when(raw != 0, raw + F.signum(raw) * EXCLAMATION_INCREMENT * bangs).otherwise(raw))
    s = F.col("__s")
    compound = F.when(F.col("__n") > 0, F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4)).otherwise(F.lit(0.0))
    out = scored.withColumn(compound_col, compound.cast("double"))
    out = out.withColumn(label_col, classify_compound(F.col(compound_col)))
    return out.drop("__tok", "__ent", "__has_lower", "__first_but", "__val", "__sum", "__n", "__s")
