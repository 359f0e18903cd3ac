"""Named queries of collection and documents: pages, backfill, document store, labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.functions.text import company_slug
from pricewake.operators import archive
from pricewake.operators import documents as docs
from pricewake.operators import external
from pricewake.operators import labels as lb
from pricewake.operators import outcomes, relabel, versions, words
from pricewake.operators.refine import FILING_KEY
from pricewake.plans import layers
from pricewake.plans.run import Run
from pricewake.sources import pages as pg


def flatten_filing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trimmed filing row per result of every valid page.

    Side outputs of the run: malformed bodies are quarantined with their
    page_id, and pages and results are counted per collection window.
    """
    run = Run.of(spark, data_dir)
    pages = run.raw("source_pages")
    flat = run.table("pages_flat", lambda: pg.flatten_filing_pages(pages))
    run.table("pages_quarantine", lambda: pg.quarantined_pages(pages))
    run.table("pages_window_counts", lambda: pg.window_counts(pages, flat))
    return flat


def filing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every page's filings in the bronze table (partitioned by year and quarter), exact repeats once."""
    run = Run.of(spark, data_dir)
    bronze = run.path("bronze_filings")
    pg.land_backfill(run.raw("source_pages"), bronze, run.path("bronze_quarantine"))
    return spark.read.parquet(bronze).select(*pg.BRONZE_COLUMNS)


def document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents by company key, date and title slug."""
    run = Run.of(spark, data_dir)
    return run.table("document_index", lambda: docs.document_index(run.raw("filing_files")))


def match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best stored document of each event by company prefix, day and subject."""
    run = Run.of(spark, data_dir)
    return run.table("document_matches", lambda: docs.match_documents(
        layers.events(run), document_index(spark, data_dir)))


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose document is not stored yet."""
    run = Run.of(spark, data_dir)
    return docs.missing_documents(layers.silver_filings(run), run.raw("filing_files"))


def document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every stored document (written)."""
    run = Run.of(spark, data_dir)
    return run.table("document_texts", lambda: docs.document_texts(run.raw("filing_files")))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each event's document: its own, else its best match; with the source that gave it."""
    run = Run.of(spark, data_dir)
    return run.table("event_texts", lambda: docs.extract_text(
        layers.events(run), document_texts(spark, data_dir), match_documents(spark, data_dir)))


def fetch_documents(spark: SparkSession, data_dir: str, fetcher: external.Fetcher,
                    tries: int = 3, partitions: int | None = None) -> DataFrame:
    """Fetch missing documents with ``fetcher`` (url -> bytes); store them; one status row per filing.

    Fetched documents are written to the run's ``fetched_files`` table as
    (path, content), the layout of the document store, and the counts per
    status to ``fetch_counts``.
    """
    run = Run.of(spark, data_dir)
    statuses = run.table("fetch_statuses", lambda: external.fetch_documents(
        missing_documents(spark, data_dir), fetcher, tries=tries, partitions=partitions))
    run.table("fetched_files", lambda: statuses.filter(F.col("status") == "fetched").select(
        F.concat(F.lit("filings/fetched/"), F.col("document_name")).alias("path"), "content"))
    run.table("fetch_counts", lambda: external.fetch_counts(statuses))
    return statuses.drop("content")


def batch_label(spark: SparkSession, data_dir: str, labeller: external.Labeller,
                tries: int = 5, partitions: int | None = None) -> DataFrame:
    """Label every pending event with ``labeller(subject, text)``; successes and failures are stored.

    New rows are numbered after the cache's last arrival and written to the
    run's ``label_cache_new`` table; merging them with the cache is
    :func:`pricewake.operators.labels.merge_label_cache`.
    """
    run = Run.of(spark, data_dir)
    pending = lb.pending_labels(layers.keyword_events(run), layers.merged_labels(run))
    texts = extract_text(spark, data_dir).select("event_id", "text", "text_source", "has_text")
    work = pending.join(texts, "event_id", "left").select(
        "event_id", "subject", "text", F.coalesce(F.col("text_source"), F.lit("none")).alias("text_source"),
        F.coalesce(F.col("has_text"), F.lit(False)).alias("has_text"))
    answers = run.table("label_answers", lambda: external.batch_label(
        work, labeller, tries=tries, partitions=partitions))
    last = run.raw("label_cache").agg(F.max("ingest_seq")).first()[0] or 0
    return run.table("label_cache_new", lambda: external.as_cache_rows(answers, last + 1))


def labelling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the merged label cache per text source, tone and intensity; texts, materiality, top errors."""
    return docs.labelling_summary(layers.merged_labels(Run.of(spark, data_dir)))


def document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored or fetched filing document with its readable text; missing ones are fetched first.

    ``web_documents`` holds what the filings' links returned. Fetched files are kept for later runs, which
    ask only for what failed. Counts of fetched, skipped and failed filings go to the run's ``archive_counts``.
    """
    run = Run.of(spark, data_dir)

    def build() -> DataFrame:
        folder = run.kept("documents")
        statuses = archive.complete_archive(layers.silver_filings(run), run.raw("filing_files"), run.raw("web_documents"), folder)
        run.table("archive_counts", lambda: external.fetch_counts(statuses))
        return archive.archive_texts(run.raw("filing_files"), folder)

    return run.table("document_archive", build)


def fetch_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every missing document's fetch: ingest_seq, path, url and status fetched, skipped or failed."""
    run = Run.of(spark, data_dir)
    return archive.judged_fetches(docs.wanted_documents(layers.silver_filings(run), run.raw("filing_files")), run.raw("web_documents"))


def unlabelled_events(run: Run, cache: DataFrame) -> DataFrame:
    """Events without a successful label in ``cache``, with the text of their document."""
    pending = layers.keyword_events(run).join(cache.filter("ok").select("event_id"), "event_id", "left_anti").select(
        "event_id", "subject", "category", "download_url").checkpoint()
    return with_document_texts(run, pending).checkpoint()


def with_document_texts(run: Run, pending: DataFrame) -> DataFrame:
    """``pending`` events (event_id, download_url, ...) with the text of their document and where it came from."""
    web = run.raw("web_documents").filter("status = 200").join(
        pending.select(F.col("download_url").alias("url")).distinct(), "url", "left_semi").select("url", "content")
    matches = match_documents(run.spark, run.data_dir).join(pending.select("event_id"), "event_id", "left_semi").select(
        "event_id", "path")
    files = archive.with_text(run.raw("filing_files").join(matches.select("path").distinct(), "path", "left_semi"))
    matched = matches.join(files, "path").select("event_id", F.col("text").alias("match_text"))
    return relabel.event_texts(pending, archive.with_text(web), matched)


def keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment, intensity and materiality that the keyword lexicon gives each event without a label."""
    run = Run.of(spark, data_dir)
    work = unlabelled_events(run, layers.merged_labels(run))
    return relabel.keyword_labeller(layers.lexicon(run))(work).select(*relabel.CACHE_COLUMNS[1:])


def label_refresh(spark: SparkSession, data_dir: str, labeller: relabel.RowLabeller | None = None) -> DataFrame:
    """The label cache after every pending event was labelled from its document, one row per event.

    ``labeller`` defaults to the keyword lexicon. Answers are kept for later runs.
    """
    run = Run.of(spark, data_dir)
    folder, cache = run.kept("label-log"), run.raw("label_cache")
    work = unlabelled_events(run, relabel.refreshed_cache(cache, folder))
    relabel.label_in_parts(work, labeller or relabel.keyword_labeller(layers.lexicon(run)), folder)
    return relabel.refreshed_cache(cache, folder).drop("ingest_seq")


def collection_windows(spark: SparkSession, data_dir: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Monthly work list of a backfill over the years of the stored pages."""
    return pg.collection_windows(Run.of(spark, data_dir).raw("source_pages"), first_year, last_year)


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that a backfill must still fetch: absent or damaged ones."""
    return pg.backfill_gaps(Run.of(spark, data_dir).raw("source_pages"), collection_windows(spark, data_dir))


def company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder and file-name key of every filing's document, from the company's legal name."""
    return Run.of(spark, data_dir).raw("filing_records").select("ingest_seq", company_slug(F.col("company_original")).alias("slug"))


def filing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of every filing, with the arrivals between which it was current.

    The run's ``filing_history`` table holds the versions with all columns of their records.
    """
    run = Run.of(spark, data_dir)
    history = run.table("filing_history", lambda: versions.filing_versions(run.raw("filing_records")))
    return history.select("from_seq", "to_seq", *FILING_KEY, "version_no", "copies", "subject", "status", "changed")


def filing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each collected record did, or did not, become a labelled event; counts go to the run's ``outcome_counts``."""
    run = Run.of(spark, data_dir)
    found = run.table("filing_outcomes", lambda: outcomes.filing_outcomes(
        run.raw("filing_records"), layers.silver_filings(run), run.raw("companies"), layers.events(run),
        layers.study_symbols(run), layers.abnormal_returns(run), layers.thresholds(run)))
    run.table("outcome_counts", lambda: found.groupBy("outcome").agg(F.count("*").alias("records")))
    return found


def word_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of filings and their documents by how often prices moved after them."""
    run = Run.of(spark, data_dir)

    def build() -> DataFrame:
        moves = layers.targets(run).filter("target is not null").select("event_id", "target", "car_6")
        events = layers.keyword_events(run).join(moves, "event_id").select(
            "event_id", "subject", "download_url", "target", "car_6").checkpoint()
        said = F.concat(F.coalesce("subject", F.lit("")), F.lit(" "), "text")
        texts = with_document_texts(run, events).select(said.alias("text"), "target", "car_6").checkpoint()
        return words.word_reactions(texts, run.raw("keyword_terms"))

    return run.table("word_reactions", build)
