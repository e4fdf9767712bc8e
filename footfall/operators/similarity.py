"""Token-similarity joins over ``(id, text)`` tables, such as company names.

Tokens come from splitting the text at every single space, case-sensitively:
trailing empty tokens are dropped, leading and inner ones (from double spaces)
are kept, and an empty or all-space text has no tokens.  Sizes count repeated
tokens; the overlap counts distinct shared tokens.

Threshold joins never compare all pairs that share a token.  They use lossless
prefix filtering: tokens are put in one global order, rarest first, and a
record joins only on the leading tokens whose remaining weight could still
reach the overlap the threshold demands.  Two records that meet the threshold
always share a token inside both prefixes, so the equi-join on prefix tokens
finds every match, and an exact check of each candidate pair removes the rest.
Common tokens such as legal suffixes sit at the end of the order and rarely
enter a prefix, which keeps hot tokens from producing quadratic candidate sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.operators.skew import HOT_KEY_ROWS, hot_key_join
from footfall.session import materialize

# Slack on the prefix bound so rounding can only widen a prefix, never cut it.
_BOUND_SLACK = 1e-9
# Prefix rows carry the tokens of their record up to this many.
_CARRIED_TOKENS = 200
# Token weights are summed as decimals with 15 places.
_FIXED_WEIGHT = "decimal(18,15)"


def tokenize(text: Column) -> Column:
    """Split at single spaces; drop trailing empties; no tokens for blank text."""
    stripped = F.regexp_replace(text, r" +\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def name_tokens(names: DataFrame, id_col: str = "name_id", text_col: str = "name") -> DataFrame:
    """``(id, tokens)`` for every row with non-null text."""
    return names.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), tokenize(F.col(text_col)).alias("tokens"))


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def token_weights(names: DataFrame, text_col: str = "name") -> DataFrame:
    """Inverse-frequency weight of each trimmed token.

    ``freq`` counts occurrences over all texts, repeats within a text included;
    ``weight = 1 / (ln(freq) + 1)``.
    """
    tokens = names.where(F.col(text_col).isNotNull()).select(tokenize(F.col(text_col)).alias("tokens"))
    return weights_of_tokens(tokens)


def weights_of_tokens(tokens: DataFrame) -> DataFrame:
    """``token_weights`` over a table with an array column ``tokens``."""
    return (
        tokens.select(F.explode("tokens").alias("raw"))
        .groupBy(_trimmed(F.col("raw")).alias("token"))
        .agg(F.count(F.lit(1)).alias("freq"))
        .select("token", "freq", (F.lit(1.0) / (F.log("freq") + F.lit(1.0))).alias("weight"))
    )


def prefix_filter_pairs(items_left: DataFrame, items_right: DataFrame | None, overlap_fraction: float,
                        hot_rows: int = HOT_KEY_ROWS, carried_tokens: int = _CARRIED_TOKENS) -> DataFrame:
    """Exact overlaps of the pairs that can reach a similarity threshold.

    Both inputs hold ``(id, token, w, size, rarity)``, one row per distinct
    token of a record: ``w`` the token's weight in the overlap, the same in
    every record, ``size`` the record's size in the same unit, and ``rarity``
    the global sort key (lower is rarer; ties break on the token).  A pair can
    match only when its overlap reaches ``overlap_fraction`` of the union, which
    is both sizes less the overlap.

    Without ``items_right`` the join is a self-join with ``left_id < right_id``.
    Returns ``(left_id, right_id, left_size, right_size, wi, i)`` where ``wi``
    sums the weights and ``i`` counts the distinct shared tokens.

    Each prefix row carries the tokens of its record, so a pair is checked where
    it is found, at its first common token, and only results leave the join.
    Records with more than ``carried_tokens`` would repeat a long list on many
    rows; they are few, and pairs with them are looked up by id.
    """
    self_join = items_right is None
    items_right = items_left if self_join else items_right
    bound = overlap_fraction * (1.0 - _BOUND_SLACK)
    weight_type = items_left.schema["w"].dataType
    sum_type = items_left.select(F.sum("w").alias("wi")).schema["wi"].dataType

    def prefix(items: DataFrame) -> DataFrame:
        order = Window.partitionBy("id").orderBy("rarity", "token")
        everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        entry = F.concat(F.col("w").cast("string"), F.lit(" "), F.col("token"))
        rest = F.sum("w").over(everything) - F.sum("w").over(before) + F.col("w")
        return (
            items.select("id", "size", entry.alias("entry"), rest.cast("double").alias("rest"),
                         (F.col("size").cast("double") * (bound / (1.0 + bound))).alias("share"),
                         F.sum("w").over(everything).cast("double").alias("weight"),
                         F.min("w").over(everything).cast("double").alias("least"),
                         F.bit_or(F.expr("shiftleft(1L, CAST(pmod(xxhash64(token), 64) AS INT))")).over(everything).alias("marks"),
                         F.collect_list(entry).over(everything).alias("entries"))
            .where(F.col("rest") >= F.col("size").cast("double") * bound)
            .withColumn("entries", F.when(F.size("entries") <= carried_tokens, F.col("entries")))
        )

    # The prefixes feed both join sides and the hot-token count, so they are
    # computed once and checkpointed.
    left_prefix = materialize(prefix(items_left))
    right_prefix = left_prefix if self_join else materialize(prefix(items_right))
    carried = ("id", "size", "share", "rest", "weight", "least", "marks", "entries")
    left, right = (
        df.select("entry", *[F.col(c).alias(f"{side}_{c}") for c in carried])
        for side, df in (("left", left_prefix), ("right", right_prefix)))
    # From their first common token on, two records share no more than either has left.
    needed = F.col("left_share") + F.col("right_share")
    fits = F.least("left_rest", "right_rest") >= needed
    # Each of 64 marks that only one record has stands for a token that the other one lacks.
    for one, other in (("left", "right"), ("right", "left")):
        lacking = F.bit_count(F.col(f"{one}_marks").bitwiseAND(F.bitwise_not(f"{other}_marks")))
        fits = fits & (F.col(f"{one}_weight") - F.col(f"{one}_least") * lacking >= needed)
    if self_join:
        fits = (F.col("left_id") < F.col("right_id")) & fits
    short_left, short_right = left.where("left_entries IS NOT NULL"), right.where("right_entries IS NOT NULL")
    weight = F.aggregate("common", F.lit(0).cast(sum_type),
                         lambda total, entry: (total + F.substring_index(entry, " ", 1).cast(weight_type)).cast(sum_type))
    pair = ["left_id", "right_id", "left_size", "right_size"]
    overlaps = (
        hot_key_join(short_left, short_right, "entry", hot_rows).where(fits)
        # A generator keeps the common tokens from being computed anew for each use.
        .select(*pair, "entry", F.explode(F.array(F.array_intersect("left_entries", "right_entries"))).alias("common"))
        .where(F.col("common")[0] == F.col("entry"))
        .select(*pair, weight.alias("wi"), F.size("common").cast("long").alias("i"))
    )
    long_left = left.where("left_entries IS NULL").drop("left_entries")
    long_right = right.where("right_entries IS NULL").drop("right_entries")
    if long_left.isEmpty() and long_right.isEmpty():
        return overlaps
    candidates = (
        hot_key_join(long_left, right.drop("right_entries"), "entry", hot_rows).where(fits).select(*pair)
        .unionByName(hot_key_join(short_left.drop("left_entries"), long_right, "entry", hot_rows).where(fits).select(*pair))
        .distinct()
    )
    return overlaps.unionByName(
        candidates.join(items_left.select(F.col("id").alias("left_id"), "token", "w"), "left_id")
        .join(items_right.select(F.col("id").alias("right_id"), "token"), ["right_id", "token"])
        .groupBy(*pair).agg(F.sum("w").alias("wi"), F.count(F.lit(1)).alias("i"))
    )


def _distinct_items(tokens: DataFrame, size: Column, weights: DataFrame | None,
                    rarity: DataFrame) -> DataFrame:
    """One row per distinct token of each record, with weight, size and rarity."""
    occurrences = tokens.select("id", size.alias("size"), F.explode(F.array_distinct("tokens")).alias("token"))
    keyed = occurrences.withColumn("trimmed", _trimmed(F.col("token")))
    keyed = keyed.join(rarity, keyed["trimmed"] == rarity["rtoken"], "left")
    if weights is None:
        w = F.lit(1).cast("long")
    else:
        keyed = keyed.join(weights.select(F.col("token").alias("wtoken"), F.col("weight")),
                           keyed["trimmed"] == F.col("wtoken"), "left")
        w = _fixed(F.coalesce(F.col("weight"), F.lit(1.0)))
    return keyed.select("id", "token", w.alias("w"), "size", F.coalesce("rfreq", F.lit(0)).alias("rarity"))


def _rarity(tokens: DataFrame) -> DataFrame:
    """Global token order: occurrences of each trimmed token over all records."""
    return (
        tokens.select(F.explode("tokens").alias("raw"))
        .groupBy(_trimmed(F.col("raw")).alias("rtoken")).agg(F.count(F.lit(1)).alias("rfreq"))
    )


def _weighted_size(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum of token weights per record, repeats included; unknown tokens weigh 1."""
    occ = tokens.select("id", F.explode("tokens").alias("token"))
    occ = occ.join(weights.select(F.col("token").alias("wtoken"), "weight"),
                   _trimmed(occ["token"]) == F.col("wtoken"), "left")
    return occ.groupBy("id").agg(F.sum(_fixed(F.coalesce("weight", F.lit(1.0)))).alias("wsize"))


def _fixed(weight: Column) -> Column:
    """A weight as a fixed-point decimal, so sums are exact and the same in
    every order; identical texts then have distance exactly 0."""
    return weight.cast(_FIXED_WEIGHT)


def _sides(left: DataFrame, right: DataFrame | None, id_col: str, text_col: str):
    lt = name_tokens(left, id_col, text_col)
    rt = None if right is None else name_tokens(right, id_col, text_col)
    everything = lt if rt is None else lt.unionByName(rt)
    return lt, rt, everything


def token_overlap(left: DataFrame, right: DataFrame | None = None, id_col: str = "name_id",
                  text_col: str = "name", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every pair sharing a token, with its distinct shared tokens, sorted.

    The output itself holds every pair behind a common token; the join spreads
    each hot token's pairs over many tasks.  A pair is listed at the first token
    that it shares, with all others, so the pairs are never shuffled.
    """
    def occurrences(names: DataFrame, side: str) -> DataFrame:
        tokens = F.array_sort(F.array_distinct("tokens"))
        return names.select(F.col("id").alias(f"{side}_id"), tokens.alias(f"{side}_tokens"), F.explode(tokens).alias("token"))

    lt, rt, _ = _sides(left, right, id_col, text_col)
    lo = materialize(occurrences(lt, "left"))
    ro = (lo.withColumnsRenamed({"left_id": "right_id", "left_tokens": "right_tokens"}) if rt is None
          else materialize(occurrences(rt, "right")))
    pairs = hot_key_join(lo, ro, "token", hot_rows)
    if right is None:
        pairs = pairs.where(F.col("left_id") < F.col("right_id"))
    return (
        # A generator keeps the shared tokens from being computed anew for each use.
        pairs.select("left_id", "right_id", "token",
                     F.explode(F.array(F.array_intersect("left_tokens", "right_tokens"))).alias("shared"))
        .where(F.col("shared")[0] == F.col("token"))
        .select("left_id", "right_id", "shared", F.size("shared").cast("int").alias("i"))
    )


def _count_join(left, right, id_col, text_col, max_distance, distinct, kind, hot_rows=HOT_KEY_ROWS):
    if not 0 <= max_distance < 1:
        raise ValueError("max_distance must be in [0, 1)")
    t = 1.0 - max_distance
    fraction = t if kind == "jaccard" else t / (2.0 - t)
    lt, rt, everything = _sides(left, right, id_col, text_col)
    rarity = _rarity(everything)
    size = F.size(F.array_distinct("tokens")) if distinct else F.size("tokens")
    il = _distinct_items(lt, size, None, rarity)
    ir = None if rt is None else _distinct_items(rt, size, None, rarity)
    pairs = prefix_filter_pairs(il, ir, fraction, hot_rows)
    s, u, i = (F.col("left_size").cast("double"), F.col("right_size").cast("double"), F.col("i").cast("double"))
    if kind == "jaccard":
        shared, total = i, s + u - i
    else:
        shared, total = F.lit(2.0) * i, s + u
    # Whole numbers decide, so a distance of exactly ``max_distance`` counts.
    limit = Fraction(str(max_distance))
    near = (total - shared) * limit.denominator <= total * limit.numerator
    return pairs.where(near).select("left_id", "right_id", (F.lit(1.0) - shared / total).alias("distance"))


def jaccard_join(left: DataFrame, right: DataFrame | None = None, *, max_distance: float = 0.3,
                 distinct: bool = False, id_col: str = "name_id", text_col: str = "name",
              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pairs with ``1 - i / (s + t - i) <= max_distance``.

    ``s`` and ``t`` count tokens with repeats unless ``distinct``; ``i`` counts
    distinct shared tokens.
    """
    return _count_join(left, right, id_col, text_col, max_distance, distinct, "jaccard", hot_rows)


def dice_join(left: DataFrame, right: DataFrame | None = None, *, max_distance: float = 0.3,
              distinct: bool = False, id_col: str = "name_id", text_col: str = "name",
              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pairs with ``1 - 2i / (s + t) <= max_distance``."""
    return _count_join(left, right, id_col, text_col, max_distance, distinct, "dice", hot_rows)


def weighted_dice_join(left: DataFrame, right: DataFrame | None = None, *, max_distance: float = 0.3,
                       weights: DataFrame | None = None, distinct: bool = False, id_col: str = "name_id",
                       text_col: str = "name", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pairs with ``1 - 2 Wi / (Ws + Wt) <= max_distance``.

    Token weights come from ``weights`` (by default ``token_weights`` over both
    inputs), looked up by trimmed token; unknown tokens weigh 1.  ``Ws`` and
    ``Wt`` sum each text's token weights, with repeats unless ``distinct``; ``Wi``
    sums the weights of the distinct shared tokens.
    """
    if not 0 <= max_distance < 1:
        raise ValueError("max_distance must be in [0, 1)")
    t = 1.0 - max_distance
    lt, rt, everything = _sides(left, right, id_col, text_col)
    if weights is None:
        weights = weights_of_tokens(everything)
    rarity = _rarity(everything)

    def items(tok: DataFrame) -> DataFrame:
        if distinct:
            tok = tok.withColumn("tokens", F.array_distinct("tokens"))
        sized = tok.join(_weighted_size(tok, weights), "id", "left")
        return _distinct_items(sized, F.coalesce("wsize", F.lit(0).cast(_FIXED_WEIGHT)), weights, rarity)

    pairs = prefix_filter_pairs(items(lt), None if rt is None else items(rt), t / (2.0 - t), hot_rows)
    total = (F.col("left_size") + F.col("right_size")).cast("double")
    distance = F.lit(1.0) - (F.col("wi") * F.lit(2)).cast("double") / total
    return (
        pairs.select("left_id", "right_id", distance.alias("distance"))
        .where(F.round("distance", 12) <= F.lit(max_distance))
    )


def best_matches(pairs: DataFrame, left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """For each left id, the right id at the smallest distance, ties by the
    smallest right id; a plain aggregate, so it combines map-side."""
    best = F.min(F.struct("distance", "right_id")).alias("best")
    return (
        pairs.groupBy("left_id").agg(best)
        .select(F.col("left_id").alias(left_name), F.col("best.right_id").alias(right_name),
                F.col("best.distance").alias("distance"))
    )


# DuckDB statements, brute force over every pair sharing a token, used to check
# the pruned joins on the ``company_names`` table.
NAME_TOKENS_CTE = r"""
WITH named AS (
  SELECT name_id AS id, regexp_replace(name, ' +$', '') AS stripped FROM company_names WHERE name IS NOT NULL
), toks AS (
  SELECT id, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ' ') END AS tokens FROM named
), occ AS (
  SELECT id, unnest(tokens) AS token FROM toks
), dtok AS (
  SELECT DISTINCT id, token FROM occ
), sizes AS (
  SELECT id, len(tokens) AS s, len(list_distinct(tokens)) AS ds FROM toks
), weights AS (
  SELECT regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token, count(*) AS freq,
         1.0 / (ln(count(*)) + 1.0) AS weight
  FROM occ GROUP BY 1
), shared AS (
  SELECT a.id AS left_id, b.id AS right_id, a.token
  FROM dtok a JOIN dtok b ON a.token = b.token AND a.id < b.id
), overlap AS (
  SELECT left_id, right_id, count(*) AS i FROM shared GROUP BY ALL
)
"""

TOKEN_OVERLAP_SQL = NAME_TOKENS_CTE + """
SELECT left_id, right_id, list_sort(list(token)) AS shared, CAST(count(*) AS INTEGER) AS i
FROM shared GROUP BY ALL
"""

TOKEN_WEIGHTS_SQL = NAME_TOKENS_CTE + "SELECT token, freq, weight FROM weights"

JACCARD_NAME_JOIN_SQL = NAME_TOKENS_CTE + """
SELECT * FROM (
  SELECT o.left_id, o.right_id, 1.0 - o.i / (a.s + b.s - o.i) AS distance
  FROM overlap o JOIN sizes a ON a.id = o.left_id JOIN sizes b ON b.id = o.right_id
) WHERE round(distance, 12) <= 0.3
"""

JACCARD_NAME_JOIN_DISTINCT_SQL = NAME_TOKENS_CTE + """
SELECT * FROM (
  SELECT o.left_id, o.right_id, 1.0 - o.i / (a.ds + b.ds - o.i) AS distance
  FROM overlap o JOIN sizes a ON a.id = o.left_id JOIN sizes b ON b.id = o.right_id
) WHERE round(distance, 12) <= 0.3
"""

DICE_NAME_JOIN_SQL = NAME_TOKENS_CTE + """
SELECT * FROM (
  SELECT o.left_id, o.right_id, 1.0 - 2.0 * o.i / (a.s + b.s) AS distance
  FROM overlap o JOIN sizes a ON a.id = o.left_id JOIN sizes b ON b.id = o.right_id
) WHERE round(distance, 12) <= 0.3
"""

WEIGHTED_CTE = NAME_TOKENS_CTE + r""", wsize AS (
  SELECT o.id, sum(CAST(coalesce(w.weight, 1.0) AS DECIMAL(18, 15))) AS ws
  FROM occ o LEFT JOIN weights w ON w.token = regexp_replace(o.token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  GROUP BY o.id
), wshared AS (
  SELECT s.left_id, s.right_id, sum(CAST(coalesce(w.weight, 1.0) AS DECIMAL(18, 15))) AS wi
  FROM shared s LEFT JOIN weights w ON w.token = regexp_replace(s.token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  GROUP BY ALL
), wdist AS (
  SELECT x.left_id, x.right_id, 1.0 - CAST(2 * x.wi AS DOUBLE) / CAST(a.ws + b.ws AS DOUBLE) AS distance
  FROM wshared x JOIN wsize a ON a.id = x.left_id JOIN wsize b ON b.id = x.right_id
)
"""

WEIGHTED_DICE_NAME_JOIN_SQL = WEIGHTED_CTE + "SELECT left_id, right_id, distance FROM wdist WHERE round(distance, 12) <= 0.3"

COMPANY_NAME_LINKAGE_SQL = r"""
WITH named AS (
  SELECT name_id AS id, source, regexp_replace(name, ' +$', '') AS stripped FROM company_names WHERE name IS NOT NULL
), toks AS (
  SELECT id, source, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ' ') END AS tokens
  FROM named
), occ AS (
  SELECT id, source, unnest(tokens) AS token,
         regexp_replace(unnest(tokens), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM toks
), weights AS (
  SELECT trimmed AS token, 1.0 / (ln(count(*)) + 1.0) AS weight FROM occ GROUP BY 1
), wsize AS (
  SELECT o.id, sum(CAST(coalesce(w.weight, 1.0) AS DECIMAL(18, 15))) AS ws
  FROM occ o LEFT JOIN weights w ON w.token = o.trimmed GROUP BY o.id
), dtok AS (
  SELECT DISTINCT id, source, token, trimmed FROM occ
), pairs AS (
  SELECT a.id AS signup_id, b.id AS registry_id, sum(CAST(coalesce(w.weight, 1.0) AS DECIMAL(18, 15))) AS wi
  FROM dtok a JOIN dtok b ON a.token = b.token AND a.source = 'signup' AND b.source = 'registry'
  LEFT JOIN weights w ON w.token = a.trimmed
  GROUP BY ALL
), dist AS (
  SELECT p.signup_id, p.registry_id, 1.0 - CAST(2 * p.wi AS DOUBLE) / CAST(x.ws + y.ws AS DOUBLE) AS distance
  FROM pairs p JOIN wsize x ON x.id = p.signup_id JOIN wsize y ON y.id = p.registry_id
)
SELECT signup_id, arg_min(registry_id, (distance, registry_id)) AS registry_id, min(distance) AS distance
FROM dist WHERE round(distance, 12) <= 0.3 GROUP BY signup_id
"""
