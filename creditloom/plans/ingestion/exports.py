"""Import a CSV export of the loan book as a typed table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from creditloom.sources import files
from creditloom.sources.csv_export import CsvExport
from creditloom.sources.tables import table_path
from creditloom.sources.versions import publish
from creditloom.sources.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def import_csv_export(
    spark: SparkSession,
    export_path: str,
    output_dir: str | None = None,
    fallback_paths: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Load a full CSV export into a typed table. The export may contain quoted line breaks and lack an id column.

    Reads the first existing file or directory among ``export_path`` and ``fallback_paths``. Other jobs can use the
    published version of ``output_dir`` as their ``data_dir``; there, ``row_id`` is the loan id if the export has none.
    Malformed records are written to ``rejected_records`` and the counts to ``load_report.json``.
    """
    export = CsvExport.read(
        spark,
        files.find_first_existing(spark, [export_path, *fallback_paths]),
        multi_line,
    )
    with publish(spark, output_dir) as version_dir:
        loans, metrics = materialize_with_metrics(
            export.records.drop("row_id"),
            table_path(version_dir, "loans"),
            rows=count("*"),
        )
        rejected_count = materialize(
            export.rejected, f"{version_dir}/rejected_records"
        ).count()
        report = {
            "rows": metrics["rows"],
            "columns": len(loans.columns),
            "rejected_records": rejected_count,
        }
        files.write_json(spark, f"{version_dir}/load_report.json", report)
    log.info("Loaded %s", report)
    return export.records.drop("loan_id")
