"""Whole corpus jobs over a folder of tables: stored documents with odd rows added. The added rows are made up for the test."""

import pytest
from pyspark.sql import functions as F
from hazecast.llm import archives, fingerprints, jaccard_join, licences, main_text, mixing, neighbours, packing, pseudonyms, quality, token_planes, vector_codes

DOCUMENT_JOBS = [jaccard_join.document_groups, token_planes.stored_ids, pseudonyms.document_pseudonyms, licences.document_licences,
                 mixing.document_mix, quality.document_quality, fingerprints.document_fingerprints]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The smallest tables; documents also hold nulls, empty texts and three copies of one text with personal data."""
    out, source = str(tmp_path_factory.mktemp("tables")), data_dir / "sf0.001"
    for name in ("pages", "embeddings", "labels"):
        spark.read.parquet(str(source / f"{name}.parquet")).write.parquet(f"{out}/{name}.parquet")
    docs = spark.read.parquet(str(source / "documents.parquet"))
    good = docs.where("lang = 'en'").orderBy(F.desc(F.length("text")), "doc_id").first()
    text = " ".join(reversed(good.text.split())) + " Write to jane.roe@mail.example for more."
    odd = [(900001, None), (900002, ""), (900003, " \n\t "), (900011, text), (900012, text), (900013, text)]
    rows = spark.createDataFrame([(i, x, good.lang, good.source, len(x or "")) for i, x in odd] + [(900004, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])).write.parquet(f"{out}/documents.parquet")
    return out


def ids(rows, name="doc_id"):
    return sorted(x[0] for x in rows.select(name).collect())


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_each_document_has_one_row(spark, folder, job):
    assert ids(job(spark, folder)) == ids(spark.read.parquet(f"{folder}/documents.parquet"))


@pytest.mark.parametrize("job", [archives.archived_pages, main_text.page_texts], ids=lambda job: job.__name__)
def test_each_page_has_one_row(spark, folder, job):
    assert ids(job(spark, folder), "page_id") == ids(spark.read.parquet(f"{folder}/pages.parquet"), "page_id")


def test_vector_jobs_cover_their_table(spark, folder):
    vectors = ids(spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL"), "vec_id")
    assert ids(vector_codes.embedding_codes(spark, folder), "vec_id") == vectors
    assert set(ids(neighbours.embedding_neighbours(spark, folder), "query_id")) == {i for i in vectors if i % 50 == 0}


def test_pieces_cover_every_document(spark, folder):
    pieces = packing.document_pieces(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert all(x.n == x.all for x in pieces.collect())
    assert ids(pieces) == ids(spark.read.parquet(f"{folder}/documents.parquet"))
