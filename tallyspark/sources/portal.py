"""The public portal export: a CSV sample of active homes per region.

Its headers carry spaces and ``#``; every column is read as text (ZIP codes
keep leading zeros) and named in snake case on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Export header -> column name.
PORTAL_HEADERS = {
    "MLS#": "mls_number",
    "SOURCE": "source",
    "PROPERTY TYPE": "property_type",
    "ADDRESS": "address",
    "CITY": "city",
    "ZIP OR POSTAL CODE": "zip_or_postal_code",
    "PRICE": "price",
    "DAYS ON MARKET": "days_on_market",
}


REGION = ("region_type", "region_name")


def read_portal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the export files below ``path``, header rows included, as text columns.

    The files lie in folders ``region_type=.../region_name=...``. Quoted values keep white space, quotes, line breaks and
    leading zeros. ``record`` is the whole text of a record that has not as many fields as the header, else null.
    ``is_header`` marks header rows, and ``file`` names the file. A file is read by one task, since a line break may belong
    to a value.
    """
    names = list(PORTAL_HEADERS.values())
    schema = StructType([StructField(c, StringType()) for c in (*names, "record", *REGION)])
    rows = (spark.read.schema(schema).option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "record").csv(path))
    is_header = F.lit(True)
    for header, name in PORTAL_HEADERS.items():
        is_header = is_header & F.col(name).eqNullSafe(F.lit(header))
    return rows.select("*", is_header.alias("is_header"), F.col("_metadata.file_path").alias("file"))
