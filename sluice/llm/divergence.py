"""How the vocabulary of each source differs from the others of its language.

1. One ``CountVectorizer`` fit finds the kept terms of every language: each
   term carries its document's language in front, so the frequencies and the
   vocabulary are those of one fit per language.
2. Terms that a language and source hold equally often in a slice of documents
   are turned into one sparse vector, and these are summed, each as often.
3. Shares of terms are whole billionths, so all sums are exact.  Sources are
   compared in blocks of terms: a block holds the shares of the terms that
   occur in a source, and one row per source for all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.pieces import byte_slices
from sluice.llm.staging import shared_path, stage
from sluice.llm.words import any_byte, word_places

if TYPE_CHECKING:
    from pyspark.ml.feature import CountVectorizerModel

#: What stands between terms: ASCII characters other than letters.
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
#: Bytes of text whose terms are counted at a time.
COUNTED_BYTES = 2 << 20
#: Added to every count, so that no share is 0.
ADDED = 5
#: Shares are given in these parts of one.
PARTS = 1_000_000_000
#: Neighbouring terms of the vocabulary that one task compares over all sources.
TERMS_PER_BLOCK = 512
ALL_TERMS = 2**31 - 1


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all texts, the number of each term in turn, and the
    row of its text."""
    data, starts, bounds = word_places(texts, NO_LETTERS)
    letter, first = ~any_byte(NO_LETTERS)[data], np.zeros(len(data), bool)
    first[starts] = True
    letters = data[letter].tobytes().lower()
    offsets = np.append(np.flatnonzero(first[letter]), len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(bounds))


def marked(words: pa.Array, lang: pa.Array) -> pa.Array:
    """Each word behind its language and a blank."""
    return pc.binary_join_element_wise(lang, words, " ")


def distinct_terms(texts: pa.Array, lang: pa.Array, most: int) -> pa.Array:
    """The distinct terms of each text, each behind its language and a blank,
    without those that ``most`` texts before it have, of texts in the order of
    their languages."""
    words, word, row = split_terms(texts)
    cells = np.sort(word << 32 | row)
    cells = cells[np.diff(cells, prepend=-1) != 0]
    word, row = cells >> 32, cells & 0xFFFFFFFF
    spoken = lang.dictionary_encode().indices.to_numpy()[row]
    wanted = np.ones(len(cells), bool)
    wanted[most:] = (word[most:] != word[:-most]) | (spoken[most:] != spoken[:-most])
    cells = np.sort(row[wanted] << 32 | word[wanted])
    row, word = cells >> 32, pa.array(cells & 0xFFFFFFFF)
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), marked(words.take(word), lang.take(pa.array(row))))


def terms(text: Column, lang: Column) -> Column:
    """The distinct terms of a text, each behind its language and a blank."""
    return F.arrow_udf(lambda texts, lang: distinct_terms(texts, lang, len(texts) + 1), "array<string>")(text, lang)


def _slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    row = 0
    for texts in byte_slices(batch["text"], max_bytes):
        yield batch.slice(row, len(texts))
        row += len(texts)


def document_terms(docs: DataFrame, most: int) -> DataFrame:
    """``terms`` of every document, without those that ``most`` others of its
    language and slice have already: more don't matter to whether ``most``
    documents hold a term."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, COUNTED_BYTES):
                part = part.sort_by("lang")
                yield pa.record_batch({"terms": distinct_terms(part["text"], part["lang"], most)})

    return docs.select("text", "lang").mapInArrow(split, "terms array<string>")


def fit_vocabulary(docs: DataFrame, min_documents: int) -> CountVectorizerModel:
    """The terms that ``min_documents`` documents of their language hold.

    A blank alone, which is no term, is added as often, since an empty
    vocabulary can't be fitted.
    """
    from pyspark.ml.feature import CountVectorizer  # not in every worker's memory

    no_term = docs.sparkSession.range(min_documents).select(F.array(F.lit(" ")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_documents, vocabSize=ALL_TERMS)
    return vectorizer.fit(docs.select("terms").union(no_term))


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A row of each language and source, and the number of every row's group."""
    lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    codes = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    _, first, group = np.unique(codes, return_index=True, return_inverse=True)
    return first, group


def group_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``times`` and the ``terms`` that a group's texts in
    one slice of documents hold so many times.  Every group of a slice also has
    a row without terms."""
    schema = "lang string, source string, times long, terms array<string>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, COUNTED_BYTES):
                first, group = _groups(part)
                words, word, row = split_terms(part["text"])
                cells, times = np.unique(group[row] << 32 | word, return_counts=True)
                key = cells >> 32 << 32 | times
                order = np.argsort(key)
                rows = np.unique(np.concatenate([np.arange(len(first)) << 32, key]))
                ends = np.append(np.searchsorted(key[order], rows), len(key)).astype(np.int32)
                lang, source = (part[name].take(pa.array(first)) for name in ("lang", "source"))
                cells, owner = cells[order], pa.array(rows >> 32)
                found = marked(words.take(pa.array(cells & 0xFFFFFFFF)), lang.take(pa.array(cells >> 32)))
                yield pa.record_batch({"lang": lang.take(owner), "source": source.take(owner),
                                       "times": pa.array(rows & 0xFFFFFFFF),
                                       "terms": pa.ListArray.from_arrays(pa.array(ends), found)})

    return docs.select("text", "lang", "source").mapInArrow(count, schema)


def group_sums(vectors: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` (its index) and ``n``, the sum of all
    vectors, each taken ``times`` times; every group has a row without a term."""
    schema = "lang string, source string, term int, n long"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, group = _groups(batch)
            indices, values = (pc.struct_field(batch["counts"], name) for name in ("indices", "values"))
            row = np.repeat(np.arange(len(group)), pc.list_value_length(indices).to_numpy(zero_copy_only=False))
            cells, cell = np.unique(group[row] << 32 | indices.flatten().to_numpy(), return_inverse=True)
            n = values.flatten().to_numpy() * batch["times"].to_numpy()[row]
            sums = np.bincount(cell, n, len(cells)).astype(np.int64)
            rows = pa.array(np.concatenate([first[cells >> 32], first]))
            term = pa.concat_arrays([pa.array((cells & 0xFFFFFFFF).astype(np.int32)), pa.nulls(len(first), pa.int32())])
            yield pa.record_batch({"lang": batch["lang"].take(rows), "source": batch["source"].take(rows), "term": term,
                                   "n": pa.array(np.concatenate([sums, np.zeros(len(first), np.int64)]))})

    return vectors.mapInArrow(add, schema).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(count: Column, total: Column, kept: Column) -> Column:
    """One more than the whole billionths of the smoothed share of a term."""
    wide = lambda value: value.cast("decimal(38,0)")
    return F.lit(1) + F.call_function("div", wide(F.lit(PARTS)) * wide(count + ADDED), wide(total + ADDED * kept))


def _distances(table: pa.Table) -> pa.Table:
    """The summed differences of every two sources over one block of terms.
    A row without a term holds the share of all terms that its source lacks."""
    named = table["source"].combine_chunks().dictionary_encode()
    row, term, p = named.indices.to_numpy(), table["term"].to_numpy(), table["p"].to_numpy()
    lacking = term < 0
    terms, column = np.unique(term[~lacking], return_inverse=True)
    shares = np.zeros((len(named.dictionary), len(terms)), np.int64)
    shares[row[lacking]] = p[lacking][:, None]
    shares[row[~lacking], column] = p[~lacking]
    value = np.concatenate([np.abs(shares - one).sum(axis=1) for one in shares])
    one, other = np.divmod(np.arange(len(value)), len(shares))
    apart = np.flatnonzero(one != other)
    return pa.table({"lang": pa.repeat(table["lang"][0], len(apart)),
                     "source": named.dictionary.take(pa.array(one[apart])),
                     "item": named.dictionary.take(pa.array(other[apart])), "value": pa.array(value[apart])})


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as ''.  Terms
    are runs of letters and non-ASCII characters with A-Z lower-cased; a
    language keeps those in at least ``min_documents`` of its documents.  A
    term's share in a group is that of its count, with ``ADDED`` more for
    every kept term, in whole billionths.  ``pair`` rows hold the summed
    differences of the shares of ``source`` and ``item``, another source of
    the language, the most different first.  ``term`` rows hold the
    ``top_terms`` terms by which a source exceeds its language most.  Equal
    values are ranked by item.  Sources without any term still take part, a
    source alone in its language has no pair, an empty table gives no rows,
    and other columns aren't read.

    The kept terms pass through the driver, as ``CountVectorizer`` holds them.
    """
    text, lang, source = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source"))
    docs = docs.select(text, lang, source)
    model = fit_vocabulary(document_terms(docs, max(1, min_documents)), min_documents)
    sums = stage(group_sums(model.transform(group_terms(docs)).drop("terms")), "term-counts")

    path = shared_path(docs.sparkSession, "vocabulary")
    model.save(path)
    vocabulary = (docs.sparkSession.read.parquet(f"{path}/data")
                  .select(F.posexplode("vocabulary").alias("term", "word")))
    item = F.substring_index("word", " ", -1)
    vocabulary = stage(vocabulary.where("word != ' '").select(
        "term", F.left("word", F.length("word") - F.length(item) - 1).alias("lang"), item.alias("item")), "kept-terms")
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    with_kept = lambda totals: (totals.join(kept, "lang", "left").withColumn("kept", F.coalesce("kept", F.lit(0))))
    groups = with_kept(sums.groupBy("lang", "source").agg(F.sum("n").alias("total")))
    langs = with_kept(sums.groupBy("lang").agg(F.sum("n").alias("total")))

    p = share(F.col("n"), F.col("total"), F.col("kept")).alias("p")
    counted = stage(sums.where("term is not null").join(groups, ["lang", "source"])
                    .select("lang", "source", "term", "n", p), "term-shares")
    return (_pairs(vocabulary, groups, counted)
            .union(_top_terms(vocabulary, langs, counted, top_terms)))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                        F.row_number().over(order).alias("rank"))


def _pairs(vocabulary: DataFrame, groups: DataFrame, counted: DataFrame) -> DataFrame:
    block = F.floor(F.col("term") / TERMS_PER_BLOCK).cast("int").alias("block")
    lacking = groups.where("kept > 0").select(
        "lang", "source", F.lit(-1).alias("term"), share(F.lit(0), F.col("total"), F.col("kept")).alias("p"))
    rows = (vocabulary.select("lang", block).distinct().join(lacking, "lang").select("lang", "block", "source", "term", "p")
            .union(counted.select("lang", block, "source", "term", "p")))
    compared = (rows.groupBy("lang", "block")
                .applyInArrow(_distances, "lang string, source string, item string, value long"))
    without = groups.where("kept = 0").select("lang", "source")
    nothing = (without.join(without.withColumnRenamed("source", "item"), "lang").where("source != item")
               .select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    return _ranked(compared.union(nothing).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _top_terms(vocabulary: DataFrame, langs: DataFrame, counted: DataFrame, top_terms: int) -> DataFrame:
    q = share(F.col("n"), F.col("total"), F.col("kept")).alias("q")
    overall = (counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(langs, "lang").select("term", q)
               .join(vocabulary.select("term", "item"), "term"))
    above = counted.join(overall, "term").select("lang", "source", "item", (F.col("p") - F.col("q")).alias("value"))
    return _ranked(above.where("value > 0"), "term").where(F.col("rank") <= top_terms)
