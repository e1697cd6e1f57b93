"""Build training sequences from raw documents: filter by perplexity and by rules, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.cli import main
from cohortlens.llm import recipe
from cohortlens.llm.mixing import DescentSettings
from cohortlens.llm.tables import TABLES

STAGES = [
    ("quality_classifier", recipe.filter_by_perplexity),
    ("quality_rules", recipe.filter_by_rules),
    ("simhash_near_dedup", recipe.deduplicate),
    ("mixing", recipe.mix),
    ("packing", recipe.pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    max_rate: float | None = None,
    max_steps: int = DescentSettings.max_steps,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir`` and publish each result under ``output`` or a scratch path.

    ``max_rate`` caps the mixing stage's sampling rates, and ``max_steps`` caps its descent iterations.
    """
    return recipe.run_stages(
        spark,
        sf_dir,
        STAGES,
        output,
        descent=DescentSettings(max_rate, max_steps=max_steps),
    )


if __name__ == "__main__":
    main(known={"pipeline": run}, tables=TABLES, program="corpus_pipeline.py")
