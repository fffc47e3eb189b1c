"""How far the wording of sources differs within each language, and which words set a source apart.

For each language, CountVectorizer finds the terms that enough of its
documents use and turns every document into an exact sparse vector of counts.
The vectors are summed by source. Pairs of sources are then compared in
blocks of terms, where only terms that both sources use are looked at one by
one: all others follow from sums over a single source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import text_or_empty, with_computed
from txnrisk.llm.stored import stored
from txnrisk.llm.text_blocks import utf8_blocks
from txnrisk.session import run_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Shares are whole numbers of this many parts, and every term counts five times more than it occurs.
UNIT, ADDED = 1_000_000_000, 5
#: Distinct terms of one vocabulary that pass through the driver at most; more are split over several.
MOST_TERMS = 4_000_000
#: Terms that are compared between sources in one group.
BLOCK = 4096
#: What each byte of a text becomes: A-Z in lower case, all other ASCII characters but letters a space.
FOLDED = np.array([b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def folded(texts: pa.Array) -> pa.Array:
    """The terms of each text with single spaces between: runs of ASCII letters and non-ASCII characters, A-Z in lower case."""
    found = [pa.array([], pa.string())]
    for _, data, offsets in utf8_blocks(texts):
        data = FOLDED[data]
        keep = data != 32
        begins = keep.copy()
        begins[1:] &= ~keep[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins = np.flatnonzero(begins & keep)
        text = np.searchsorted(offsets, begins, side="right")
        keep[begins[1:][text[1:] == text[:-1]] - 1] = True  # the space before each further term of a text
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
        found.append(pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[keep])))
    return pa.concat_arrays(found)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sparse vectors of each source in a batch."""
    for batch in batches:
        source, vector = batch.column("source").dictionary_encode(), batch.column("vector")
        indices, values = vector.field("indices"), vector.field("values").flatten().to_numpy(zero_copy_only=False)
        sizes = indices.value_lengths().to_numpy(zero_copy_only=False)
        terms = indices.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        width = int(terms.max()) + 1 if len(terms) else 1
        cells, at = np.unique(np.repeat(source.indices.to_numpy(zero_copy_only=False), sizes) * width + terms,
                              return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            source.dictionary.take(pa.array(cells // width)), pa.array(cells % width, pa.int32()),
            pa.array(np.bincount(at, values, len(cells)).astype(np.int64)),
        ], ["source", "term_id", "n"])


def _counts_of_language(docs: DataFrame, vocabularies: int, least_documents: int) -> list[DataFrame]:
    """(source, term, n) of the kept terms, one table for each vocabulary."""
    found = []
    for part in range(vocabularies):
        some = docs if vocabularies == 1 else docs.withColumn("terms", F.filter(
            "terms", lambda t: F.pmod(F.xxhash64(t), F.lit(vocabularies)) == part))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_documents),
                                vocabSize=2**31 - 1).fit(some)
        if not model.vocabulary:
            continue
        # The saved model is the table of terms: its one row holds them in the order of their numbers.
        path = run_dir(docs.sparkSession, "vocabulary")
        model.save(path)
        terms = docs.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("term_id", "term"))
        sums = model.transform(some).select("source", "vector").mapInArrow(
            _summed, "source string, term_id int, n long").groupBy("source", "term_id").agg(F.sum("n").alias("n"))
        found.append(sums.join(terms, "term_id").select("source", "term", "n"))
    return found


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Occurrences of each language's kept terms by source: lang, source, term, n.

    A term is kept if at least ``least_documents`` documents of the language
    use it. Null texts, languages and sources count as empty. Sources without
    a kept term have no rows.
    """
    spark = docs.sparkSession
    rows = with_computed(docs.select(
        text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"), F.col("text").cast("string")),
        "text", "terms", T.StringType(), folded).drop("text")
    # One folder for each language, so that each is read on its own.
    path = run_dir(spark, "terms")
    rows.withColumn("folder", F.hex(F.encode("lang", "UTF-8"))).withColumn(
        "folder", F.concat(F.lit("l"), "folder")).write.partitionBy("folder").parquet(path)
    rows = spark.read.schema("lang string, source string, terms string, folder string").parquet(path)
    n_terms = 1 + F.octet_length("terms") - F.octet_length(F.replace("terms", F.lit(" "), F.lit("")))
    languages = rows.groupBy("folder", "lang").agg(F.count(F.lit(1)).alias("documents"), F.sum(n_terms).alias("n")).where(
        F.col("documents") >= least_documents).orderBy("folder")
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    for folder, lang, _, n in languages.collect():  # a row for each language
        own = rows.where((F.col("folder") == folder) & (F.col("terms") != "")).select(
            "source", F.split("terms", " ").alias("terms"))
        most = n // least_documents  # kept terms, each of which occurs that often
        if most > most_terms:
            most = own.select(F.explode("terms").alias("t")).agg(F.approx_count_distinct("t")).first()[0]
        for part in _counts_of_language(own, 1 + most // most_terms, least_documents):
            counts = counts.union(part.select(F.lit(lang).alias("lang"), "source", "term", "n"))
    return counts


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term, in whole parts of ``UNIT`` and never 0."""
    n, total, terms = (F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c for c in (n, total, terms))
    above = (n + ADDED).cast("decimal(22,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = total + (terms * ADDED).cast("decimal(22,0)")
    return F.call_function("div", above, below) + 1


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources over one block of a language's terms, as far as a term is used.

    A row without a term stands for a source and its share of unused terms.
    For sources g and h with unused shares z(g) and z(h), the sum over the
    used terms less |z(g) - z(h)| for each is: g's terms against z(h), h's
    terms against z(g), and a correction for the terms of both.
    """
    sources = rows[rows["term"].isna()].sort_values("source")
    names, unused = sources["source"].to_numpy(), sources["unused"].to_numpy(np.int64)
    used = rows[rows["term"].notna()]
    who = np.searchsorted(names, used["source"].to_numpy())
    term, share_ = pd.factorize(used["term"])[0], used["share"].to_numpy(np.int64)
    order = np.argsort(term, kind="stable")
    who, term, share_ = who[order], term[order], share_[order]
    first = np.searchsorted(term, np.arange(term.max() + 2 if len(term) else 1))
    apart = np.abs(unused[:, None] - unused[None, :])
    total = np.zeros((len(names), len(names)), np.int64)
    for g in range(len(names)):
        mine = np.flatnonzero(who == g)
        if not len(mine):
            continue
        # Against sources without the term: sums of |share - z| over sorted shares.
        ascending = np.sort(share_[mine])
        sums = np.concatenate([[0], np.cumsum(ascending)])
        below = np.searchsorted(ascending, unused)
        alone = unused * below - sums[below] + (sums[-1] - sums[below]) - unused * (len(mine) - below)
        alone = alone - len(mine) * apart[g]
        total[g] += alone
        total[:, g] += alone
        # Terms that other sources have as well.
        size = first[term[mine] + 1] - first[term[mine]]
        end = np.cumsum(size)
        at = np.repeat(first[term[mine]] - end + size, size) + np.arange(end[-1])
        p, q, h = np.repeat(share_[mine], size), share_[at], who[at]
        both = np.abs(p - q) - np.abs(p - unused[h]) - np.abs(q - unused[g]) + apart[g][h]
        np.add.at(total[g], h, both)
    g, h = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"source": names[g], "item": names[h], "value": total[g, h]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block: int = BLOCK, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare every source with the others of its language, and list the terms it overuses.

    Takes ``text``, ``lang`` and ``source``; nulls count as empty. Returns
    lang, source, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest
    value first, ties by item). Part 'pair' has each other source of the
    language, with the summed difference of the shares of all kept terms. Part
    'term' has the ``top_terms`` terms whose share in the source exceeds that
    in the whole language by most. Shares are smoothed and exact. A language
    without kept terms has pairs of value 0, and a lone source has none.
    """
    counts = stored(term_counts(docs, least_documents, most_terms), "term-counts")
    groups = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source")).distinct()
    of_terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    of_langs = of_terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    of_sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(groups.join(of_sources, ["lang", "source"], "left").join(of_langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]
    ).withColumn("unused", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0)), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))
    top = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = shares.join(of_terms, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - share("lang_n", "lang_total", "terms")).alias("value")
    ).where("value > 0").withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= top_terms)

    n_blocks = F.expr(f"cast(ceil(terms / {block}) as int)")
    used = shares.select("lang", "source", "term", "share", "unused",
                         F.pmod(F.xxhash64("term"), n_blocks).cast("int").alias("block"))
    present = groups.where("terms > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"), "unused",
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _compare_block(rows).assign(lang=key[0])[["lang", "source", "item", "value"]]

    differing = used.unionByName(present).groupBy("lang", "block").applyInPandas(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("used_value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = groups.join(other, "lang").where("source != item").join(differing, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.coalesce("used_value", F.lit(0)) + F.col("terms") * F.abs(F.col("unused") - F.col("other_unused"))
         ).alias("value")).withColumn("rank", F.row_number().over(top))
    return pairs.unionByName(overused)
