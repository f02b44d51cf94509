"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves the input schema.

To run it as a job, pass this file to spark-submit with ``--input`` and ``--store``.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.decontamination import drop_contaminated
from dialmart.llm.exact_dedup import drop_exact_duplicates
from dialmart.llm.jaccard_join import drop_near_duplicates
from dialmart.llm.language_id import fit_languages, filter_by_language
from dialmart.llm.mixing import mix_sources
from dialmart.llm.runtime import prompt_shuffle_cleanup
from dialmart.session import build_session
from dialmart.sources.store import Store
from dialmart.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts that are null, contain no letters or match no known language are dropped. Filtering uses
    the predicted language, not the row's own ``lang``. If every ``lang`` is null, no rows are kept.
    """
    return filter_by_language(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with a null id or no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill the token budget by temperature sampling across sources, including the null source."""
    return mix_sources(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]

# Maps a stage to the input table that it is the first to use.
_INPUT_TABLES = {"language_id": "documents", "decontamination": "benchmark"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    return run_pipeline(Store.fresh(spark), sf_dir)


def run_pipeline(store: Store, data_dir: str) -> DataFrame:
    """Run the stages whose tables in ``store`` are missing or stale, and return the mix.

    Each stage's table is published atomically with its lineage, so an interrupted job resumes at
    the unfinished stage and a new benchmark does not rerun deduplication. Changes to the stage
    code are not detected and require a new store.
    """
    spark, lineage = store.spark, {}
    docs = read_table(spark, data_dir, "documents")
    with prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            if table := _INPUT_TABLES.get(name):
                lineage[table] = _file_metadata_hash(spark, table_path(data_dir, table))
            if store.holds(name) and store.version(name).notes == lineage:
                log.info("%s is up to date", name)
            else:
                log.info("running %s", name)
                with store.release() as release:
                    release.write(name, stage(spark, docs, data_dir), notes=lineage)
            version = store.version(name)
            docs, lineage = store.read(name, version), {name: version.run_id}
    return docs


def _file_metadata_hash(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "--input", required=True, help="holds the documents and benchmark tables"
    )
    parser.add_argument("--store", required=True, help="gets the table of each stage")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)

    store = Store(build_session(), args.store, in_catalog=False)
    run_pipeline(store, args.input)
    for name, version in store.versions([name for name, _ in STAGES]).items():
        run_dir = store.run_folder(name, version.run_id)
        print(f"{name}: {store.read(name, version).count()} rows in {run_dir.path}")


if __name__ == "__main__":
    main()
