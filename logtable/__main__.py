"""Command line: ``python -m logtable JOB BASE_DIR OUT [VERSION]``.

JOB is one of the pipelines (word_count, favourite_colour, bank_balance,
purchase_enrichment), an incremental run (resume_word_counts,
resume_balances, merge_profiles; these may take a VERSION), or any batch job as
``<module>.<function>`` under ``logtable.plans`` (for example
``words.top_words``), whose result is written to OUT.
"""

from __future__ import annotations

import importlib
import sys

from logtable import jobs
from logtable.session import build_session

PIPELINES = {
    "word_count": jobs.run_word_count,
    "favourite_colour": jobs.run_favourite_colour,
    "bank_balance": jobs.run_bank_balance,
    "purchase_enrichment": jobs.run_purchase_enrichment,
}
INCREMENTAL = {
    "resume_word_counts": jobs.resume_word_counts,
    "resume_balances": jobs.resume_balances,
    "merge_profiles": jobs.merge_profiles,
}


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    job, base_dir, out = argv[:3]
    spark = build_session()
    if job in PIPELINES:
        print(PIPELINES[job](spark, base_dir, out))
    elif job in INCREMENTAL:
        print(INCREMENTAL[job](spark, base_dir, out, int(argv[3]) if len(argv) > 3 else None))
    else:
        module, _, name = job.rpartition(".")
        fn = getattr(importlib.import_module(f"logtable.plans.{module}"), name)
        print(jobs.run(spark, fn, base_dir, out))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
