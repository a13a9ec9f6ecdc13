"""One job per operator over the text tables of a data folder; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import fingerprints as prints
from basketlens.llm.importance import resample
from basketlens.llm.language import fit_languages, identify_languages
from basketlens.llm.mixing import mix
from basketlens.llm.neighbours_in_order import with_next_text
from basketlens.llm.packing import pack_documents
from basketlens.llm.sharding import place_documents
from basketlens.llm.simhash_dedup import near_duplicate_groups
from basketlens.llm.suffix_dedup import remove_repeats
from basketlens.llm.tables import read_text_table
from basketlens.llm.tokens import tokenizer_file
from basketlens.llm.toxicity import SentenceScorer, fit_from_labels, score_documents
from basketlens.llm.url_filter import judge_urls
from basketlens.llm.vector_search import nearest
from basketlens.session import checkpoint_root

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
#: Hosts of link farms and pill shops; their subdomains are blocked with them.
BLOCKED_HOSTS = tuple(f"{name}.example.{end}" for name in ("spam-farm", "cheap-pills") for end in ("com", "net", "org"))

STORAGE_SHARDS = [f"shard-{i:03}" for i in range(256)]

#: Sources that are edited by people; all others count as web crawl.
CURATED_SOURCES = tuple(f"src{i}" for i in range(10, 20))
MIXTURE = {
    ("web",): 0.6, ("curated",): 0.4,
    **{(domain, lang): share for domain in ("web", "curated")
       for lang, share in (("en", 0.5), ("de", 0.2), ("fr", 0.2), ("es", 0.1))},
}
MIXTURE_SHARE = 0.8


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    groups = near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups.select("doc_id", prints.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every 100-byte string that starts earlier in the corpus is cut."""
    cut = remove_repeats(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the longest rule that covers it, and by the list of blocked hosts."""
    return judge_urls(read_text_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS, BLOCKED_HOSTS)


def storage_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage shard of every document."""
    return place_documents(read_text_table(spark, data_dir, "documents"), STORAGE_SHARDS)


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one.

    The edit replaces the last third of each document by the beginning of the next
    one. For documents whose id is divisible by 20, ``near_documents`` counts the
    others whose fingerprints differ in at most three bits.
    """
    checkpoint_root(spark)
    texts = with_next_text(read_text_table(spark, data_dir, "documents"))
    length = F.length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), length - replaced),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced),
    )

    def identity(text: str) -> Column:
        return F.struct(F.xxhash64(text), F.length(text))

    numbered = texts.withColumns({"edited": edited, "row": F.monotonically_increasing_id()})
    rows = numbered.select(
        "row", "doc_id", length.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), identity("text").alias("own"),
        F.when(F.col("next_text").isNotNull(), identity("next_text")).alias("next"),
        F.inline(F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
            F.struct(F.lit(True).alias("is_edited"), F.coalesce("edited", F.lit("")).alias("text")),
        )),
    )
    keys = ["row", "doc_id", "n_chars", "edited_sha256", "own", "next"]
    both = prints.add_fingerprints(rows, [*keys, "is_edited"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
    ).checkpoint()

    known = both.groupBy(F.col("own").alias("next")).agg(F.first("fingerprint").alias("next_fingerprint"))
    asked = both.where(F.col("doc_id") % 20 == 0)
    members = both.groupBy("fingerprint").agg(F.count("*").alias("members"))
    near = (
        prints.within_radius(asked, members).join(members, "fingerprint")
        .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("members") - 1).alias("near"))
    )
    return both.join(known, "next", "left").join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        prints.as_hex(F.col("fingerprint")).alias("fingerprint"),
        prints.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        prints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        prints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("near")).alias("near_documents"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document as training sequences of at most 2,048 tokens, with a checksum of each one's ids."""
    packed = pack_documents(read_text_table(spark, data_dir, "documents"), tokenizer_path or tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def mixture_levels() -> dict[str, Column]:
    """The tree that the mixture's weights refer to: domain, language, source."""
    domain = F.when(F.col("source").isin(*CURATED_SOURCES), "curated").otherwise("web")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is read so that domains, languages and sources meet their target weights."""
    docs = read_text_table(spark, data_dir, "documents")
    taken = mix(docs, mixture_levels(), MIXTURE, budget_share=MIXTURE_SHARE, epochs=4)
    return taken.select(
        "doc_id", *(F.col("mix_leaf")[i].alias(name) for i, name in enumerate(mixture_levels())),
        F.col("mix_tokens").alias("tokens"), F.col("mix_copies").alias("copies"),
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> SentenceScorer:
    """A scorer fitted to the labels that are not held out."""
    return fit_from_labels(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with the sentences that make it so."""
    docs = read_text_table(spark, data_dir, "documents")
    scored = score_documents(docs, toxicity_scorer(docs, read_text_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "offending")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every vector whose id is divisible by 50."""
    return nearest(read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as predicted from its text; a fifth of the documents is kept for measuring."""
    docs = read_text_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    docs, target = (read_text_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target)
