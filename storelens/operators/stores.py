"""Store resolution: free-text locations to store numbers.

Reports and surveys spell locations many ways.  Resolution runs on the
*distinct* location strings only, then the answer is joined back, so its cost
grows with the number of spellings, not with the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import is_ascii, location_key, name_key
from storelens.operators.calendar import bounds
from storelens.session import materialize


ADDRESS_TAIL = r"^.*? - (.*)$"  # what follows the first ' - ' of a normalized location


def keyed_text(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the location key of ``col``.  ASCII rows take the native path;
    only the others are sent through the Unicode normaliser, so the Python
    step sees just the rows that need it."""
    plain = df.filter(is_ascii(col)).withColumn(out, location_key(col, unicode_normalize=False))
    other = df.filter(~is_ascii(col)).withColumn(out, location_key(col, unicode_normalize=True))
    return plain.unionByName(other)


def _dimension(stores: DataFrame) -> DataFrame:
    dim = keyed_text(stores.select("pc_number", "ordinal", "location"), "location", "loc_key").drop("location")
    dim = dim.withColumn("tail_key", F.trim(F.regexp_extract("loc_key", ADDRESS_TAIL, 1)))
    return dim


def _substrings(c: Column, lo: Column, hi: Column) -> Column:
    """Distinct substrings of ``c`` whose length is in [lo, hi]."""
    n = F.length(c)

    def at(i: Column) -> Column:
        top = F.least(hi, n - i + 1)
        return F.when(lo <= top, F.transform(F.sequence(lo, top), lambda ln: F.substring(c, i, ln)))

    starts = F.when(n >= 1, F.sequence(F.lit(1), n))
    return F.array_distinct(F.flatten(F.filter(F.transform(starts, at), lambda a: a.isNotNull())))


def _lowest(keyed: DataFrame, key: str) -> DataFrame:
    """One row per key with its lowest store, so that a key that many stores
    share is joined once."""
    return (keyed.filter(F.col(key) != "").groupBy(F.col(key).alias("key"))
            .agg(F.min(F.struct("ordinal", "pc_number")).alias("store")))


def _inside_text(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(text, store) for every key that is part of the text: the key equals
    one of the text's substrings of a key's length, so the work per text is
    linear in its length."""
    lo, hi = bounds(keys.select(F.length("key").alias("n")), "n")
    # The bounds are bound to columns first: a subquery may not sit inside
    # the lambdas that generate the substrings.
    ranged = texts.select("text", "k", lo.alias("__lo"), hi.alias("__hi"))
    parts = ranged.select("text", F.explode(_substrings(F.col("k"), F.col("__lo"), F.col("__hi"))).alias("key"))
    return parts.join(keys, "key").select("text", "store")


def _inside_store(texts: DataFrame, dim: DataFrame) -> DataFrame:
    """(text, store) for every text that is part of a store's location: the
    text equals one of the location's substrings, which the dimension bounds."""
    parts = dim.select("ordinal", "pc_number", F.explode(
        _substrings(F.col("loc_key"), F.lit(1), F.length("loc_key"))).alias("part"))
    return texts.join(_lowest(parts, "part"), texts.k == F.col("key")).select("text", "store")


def resolve_locations(locations: DataFrame, stores: DataFrame, col: str = "location") -> DataFrame:
    """One row per distinct location text with the resolved ``pc_number``.

    The first rule that finds a store decides: its normalized location equals
    the text; its address (what follows the first ' - ') equals the text or
    the text's own address; its location contains the text or is contained in
    it; its address is contained in the text.  Of several stores the lowest
    in display order wins.  Blank text stays unresolved."""
    # The dimension and the distinct spellings, with their keys, are written
    # once: every rule below reads them.
    dim = materialize(_dimension(stores))
    texts = materialize(keyed_text(locations.select(F.col(col).alias("text")).distinct(), "text", "k").withColumn(
        "k_tail", F.trim(F.regexp_extract("k", ADDRESS_TAIL, 1))))
    left, answers = texts.filter(F.col("k") != ""), []
    places, tails = _lowest(dim, "loc_key"), _lowest(dim, "tail_key")

    def equal(texts: DataFrame, own: str, keys: DataFrame) -> DataFrame:
        return texts.join(keys, texts[own] == keys["key"]).select("text", "store")

    for rule in (lambda t: equal(t, "k", places),
                 lambda t: equal(t, "k", tails).union(equal(t, "k_tail", tails)),
                 lambda t: _inside_store(t, dim).union(_inside_text(t, places)),
                 lambda t: _inside_text(t, tails)):
        found = materialize(rule(left).groupBy("text").agg(F.min("store").alias("store")))
        answers.append(found)
        left = left.join(found, "text", "left_anti")
    resolved = reduce(DataFrame.union, answers)
    return texts.select("text").join(resolved, texts["text"].eqNullSafe(resolved["text"]), "left").select(
        texts["text"].alias(col), "store.pc_number")


def lookup_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach the store name by PC number (left join; the dimension is small
    and Spark broadcasts it when its measured size allows)."""
    return df.join(stores.select("pc_number", F.col("store").alias("store_name")), "pc_number", "left")


def _name_map(stores: DataFrame) -> DataFrame:
    """Name key -> canonical store name and number (lowest ordinal wins)."""
    named = stores.filter(F.col("store").isNotNull()).select(
        name_key("store").alias("__key"), F.struct("ordinal", "store", "pc_number").alias("s"))
    return (named.filter(F.col("__key") != "").groupBy("__key").agg(F.min("s").alias("s"))
            .select("__key", F.col("s.store").alias("__name_store"), F.col("s.pc_number").alias("__name_pc")))


def _pc_map(stores: DataFrame) -> DataFrame:
    """Store number -> canonical store name (lowest ordinal wins)."""
    return (stores.filter(F.col("pc_number").isNotNull())
            .groupBy(F.col("pc_number").alias("__pc"))
            .agg(F.min_by("store", "ordinal").alias("__pc_store")))


def canonical_store(df: DataFrame, stores: DataFrame, col: str = "store") -> DataFrame:
    """Add ``canonical_store`` and ``matched_by``: the dimension's name whose
    name key equals the label's, else the name of the row's ``pc_number``.

    Both lookups are equi-joins against the store dimension, whose size is
    the number of stores; Spark measures it and broadcasts it when small."""
    keyed = df.withColumn("__key", name_key(col))
    out = (keyed.join(_name_map(stores), "__key", "left")
           .join(_pc_map(stores), F.col("pc_number") == F.col("__pc"), "left"))
    matched = (F.when(F.col("__name_store").isNotNull(), F.lit("name"))
               .when(F.col("__pc_store").isNotNull(), F.lit("pc_number")))
    return (out.withColumn("canonical_store", F.coalesce("__name_store", "__pc_store"))
            .withColumn("matched_by", matched)
            .withColumn("pc_conflict", F.col("__name_pc").isNotNull() & (F.col("__name_pc") != F.col("pc_number")))
            .drop("__key", "__name_store", "__name_pc", "__pc", "__pc_store"))


def rename_stores(df: DataFrame, stores: DataFrame, col: str = "store") -> DataFrame:
    """Rewrite alias spellings of store names to the dimension's name;
    labels that resolve to no store are kept as they are."""
    out = canonical_store(df, stores, col)
    return out.withColumn(col, F.coalesce("canonical_store", F.col(col))).select(*df.columns)


def store_name_aliases(facts: dict[str, DataFrame], stores: DataFrame, col: str = "store") -> DataFrame:
    """Per fact table, store label as written and the name it resolves to
    (a label that only resolves by store number can point to several): how
    it was matched, its rows, the rows a rename rewrites and the rows whose
    store number disagrees with the store the name points to.

    Every table is first reduced to its (label, store number) counts with a
    map-side-combined aggregation, so only the distinct spellings reach the
    dimension joins."""
    parts = None
    for name, df in facts.items():
        counts = (df.groupBy(col, "pc_number").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("table_name", F.lit(name)))
        parts = counts if parts is None else parts.unionByName(counts)
    resolved = canonical_store(parts, stores, col)
    renamed = F.col("canonical_store").isNotNull() & ~F.col(col).eqNullSafe(F.col("canonical_store"))
    return resolved.groupBy("table_name", col, "canonical_store", "matched_by").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(renamed, F.col("rows")).otherwise(0)).alias("rows_renamed"),
        F.sum(F.when(F.col("pc_conflict"), F.col("rows")).otherwise(0)).alias("pc_conflicts"))
