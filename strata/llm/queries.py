"""Jobs over a folder of tables, each one operator of this package with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import decode_ids, encode_texts
from strata.llm.decontaminate import find_passages
from strata.llm.embeddings import vector_groups
from strata.llm.licenses import find_licenses
from strata.llm.packing import packed, token_pieces
from strata.llm.phrases import find_phrases
from strata.llm.secrets import FORMS, find_secrets
from strata.llm.simhash import near_duplicate_groups
from strata.llm.suffix_dedup import without_repeats
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.llm.url_filter import UrlRule, host_rule, judge_urls
from strata.llm.warc import read_records, write_archives
from strata.llm.word_runs import find_runs
from strata.session import work_dir
from strata.sources.files import read_table

# Hosts, with the start of their paths, that the crawl takes or leaves.
HOST_RULES = [
    host_rule("com", "/", "allow"),
    host_rule("example.com", "/en/", "block"),
    host_rule("www.example.com", "/en/", "allow"),
    host_rule("net", "/es/", "block"),
    host_rule("net", "/fr/", "block"),
]
# Pages elsewhere that are no prose: advertising hosts, sign-in forms and downloads.
PAGE_RULES = [UrlRule(p, "block") for p in (
    "*.ads.**", "*.adserver.**", "**/login/**", "**/signin/**", "**/cart/**", "**.exe", "**.zip", "**.iso")]

# Chance from which a document counts as toxic.
TOXIC = 0.7


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read every record back."""
    index = write_archives(read_table(spark, root, "pages"), work_dir(spark, "warc"))
    return read_records(index, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages repeated in each document, and whether they make up a twentieth of it."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "items", "spans")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the crawl keeps by their URL."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), [*HOST_RULES, *PAGE_RULES])
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary, by default the multilingual byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both tell whether anything changed."""
    encoded = encode_texts(read_table(spark, root, "documents"), vocabulary_path(), keep=["doc_id"])
    sized = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                           F.size("starts").cast("long").alias("n_pieces"),
                           F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256)
                           .alias("ids_sha256"), "ids")
    return decode_ids(sized, vocabulary_path()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_pieces")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints are linked at four bits or fewer."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), length=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them are."""
    found = find_secrets(read_table(spark, root, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    known = F.filter("secrets", lambda s: s["kind"].isin(*FORMS))
    counts = [F.size(F.array_compact(F.transform("secrets.kind", lambda k: F.when(k == F.lit(kind), k)))).cast("long")
              .alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to judge the scores by."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from two thirds of the labels."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, read_table(spark, root, "labels").filter(~held_out(F.col("doc_id"))))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states, and where."""
    found = find_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                        F.size("notices").cast("long").alias("n_notices"), "notices")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.95 or more."""
    groups = vector_groups(read_table(spark, root, "embeddings"), threshold=0.95)
    return groups.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that begin elsewhere in the corpus too."""
    cut = without_repeats(read_table(spark, root, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def word_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, the run with the most repeats, and digests of all runs and of what is left."""
    found = find_runs(documents, keep=["doc_id"])
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.concat_ws("", F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))))
    return found.select("doc_id", "n_words", "collapsed", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(listed.cast("binary"), 256).alias("runs_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256",
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in as few training sequences of 1024 tokens as possible."""
    pieces = token_pieces(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"), 1024, keep=["doc_id"])
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that most belong together."""
    return find_phrases(read_table(spark, root, "documents"), longest=3, least=10, share=50, top=2000)
