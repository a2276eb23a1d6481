"""Readers for landed files: tab-separated extracts, dated CSV drops, paged JSON, sheet, record and CRM
exports, and GeoJSON layers.

Every reader is a distributed scan; only schema-level metadata (header names, a sheet's column titles,
the presence of a dated file) is looked at on the driver.

JSON of unknown shape is parsed once into variant values, which are kept under the shared checkpoint folder; both its
columns and its rows come from those.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DecimalType, DoubleType, NullType, StringType, StructField, StructType,
                               VariantType)

from civicflow.session import pinned
from civicflow.sources.schema import flatten_nested, normalize_columns, strict_name


def tsv_scan(spark: SparkSession, path: str, schema: StructType, style: str = "strict") -> DataFrame:
    """Tab-separated ISO-8859-1 files with LF line ends: the header is normalized to safe names, then
    columns are cast to ``schema`` (named by the normalized header); a value that cannot be cast fails."""
    raw = (spark.read.option("header", True).option("sep", "\t").option("encoding", "ISO-8859-1")
           .option("lineSep", "\n").option("inferSchema", False).csv(path))
    named = normalize_columns(raw, style)
    return named.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def stamp(day: dt.date) -> str:
    """A date as the ``MMDDYYYY`` stamp of landed file names."""
    return day.strftime("%m%d%Y")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def dated_drop_path(spark: SparkSession, folder: str, prefix: str, as_of: dt.date, lag_days: int = 1) -> str | None:
    """The drop stamped ``MMDDYYYY`` with ``as_of`` or up to ``lag_days`` before it (newest first)."""
    for back in range(lag_days + 1):
        candidate = f"{folder.rstrip('/')}/{prefix}_{stamp(as_of - dt.timedelta(days=back))}.csv"
        if _exists(spark, candidate):
            return candidate
    return None


def dated_csv_scan(spark: SparkSession, folder: str, prefix: str, as_of: dt.date, lag_days: int = 1,
                   schema: StructType | None = None) -> DataFrame:
    """Read today's (or the latest within ``lag_days``) CSV drop, with its file's stamp as ``drop_date``."""
    path = dated_drop_path(spark, folder, prefix, as_of, lag_days)
    if path is None:
        raise FileNotFoundError(f"no {prefix} drop for {as_of} or the {lag_days} days before")
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    df = reader.csv(path)
    stamp_text = F.regexp_extract(F.col("_metadata.file_path"), r"_(\d{8})\.csv(/|$)", 1)
    return df.withColumn("drop_date", F.to_date(stamp_text, "MMddyyyy"))


def _column_type(kind: DataType) -> DataType:
    """The type in which values found in JSON are kept: text where documents disagree or hold only nulls, doubles for
    fractions."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _column_type(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_column_type(kind.elementType))
    if isinstance(kind, (VariantType, NullType)):
        return StringType()
    return DoubleType() if isinstance(kind, DecimalType) and kind.scale else kind


def json_values(spark: SparkSession, path: str, multi_line: bool = False, field: str | None = None) -> DataFrame:
    """The JSON documents under ``path``, or one ``field`` of each, as a column ``value`` of the type that fits them all."""
    docs = spark.read.option("singleVariantColumn", "doc").option("multiLine", multi_line).json(path)
    docs = pinned(docs.select(F.variant_get("doc", f"$['{field}']", "variant").alias("doc")) if field else docs)
    found = docs.agg(F.schema_of_variant_agg("doc")).first()[0]
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    kind = _column_type(StructType.fromDDL(f"value {ddl}")["value"].dataType)
    return docs.select(F.col("doc").cast(kind).alias("value"))


def paged_json_scan(spark: SparkSession, path: str, records: str, fields: list[str],
                    record_schema: StructType | None = None, sep: str = "_", multi_line: bool = False) -> DataFrame:
    """Concatenate the ``records`` arrays of landed JSON pages, flatten nested records to ``parent_child``
    columns and keep an allow-list of fields; a listed field no page carries is a null text column.

    Pages are one JSON document per line, or one per file with ``multi_line``. With a ``record_schema`` they are read
    in one pass, and nothing is kept."""
    if record_schema is not None:
        schema = StructType().add(records, ArrayType(record_schema))
        pages = spark.read.option("multiLine", multi_line).schema(schema).json(path).select(F.col(records).alias("value"))
    else:
        pages = json_values(spark, path, multi_line, records)
        if not isinstance(getattr(pages.schema["value"].dataType, "elementType", None), StructType):  # no page holds a record
            pages = spark.createDataFrame([], "value array<struct<>>")
    rows = flatten_nested(pages.select(F.explode("value").alias("r")).select("r.*"), sep)
    return rows.select(*[F.col(f"`{f}`") if f in rows.columns else F.lit(None).cast(StringType()).alias(f)
                         for f in fields])


SHEET = ("columns struct<data: array<struct<title: string>>>, "
         "rows array<struct<rowNumber: long, cells: array<struct<displayValue: string, value: string>>>>")


def sheet_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Sheet exports (``columns: {data: [{id, title}]}``, ``rows: [{rowNumber, cells: [{displayValue, value}]}]``)
    to a table of text: cell i belongs to column i; the value is displayValue, or value when that is null or empty.
    All sheets of one path share their columns, so the titles are those of the first."""
    sheet = spark.read.option("multiLine", multi_line).schema(SHEET).json(path)
    first = sheet.select("columns.data.title").where("title is not null").first()
    cells = []
    for i, title in enumerate(first["title"] if first else []):
        cell = F.get(F.col("row.cells"), i)
        cells.append(F.coalesce(F.nullif(cell["displayValue"], F.lit("")), cell["value"]).alias(strict_name(title)))
    return sheet.select(F.explode("rows").alias("row")).select(F.col("row.rowNumber").alias("row_number"), *cells)


def record_scan(spark: SparkSession, path: str, style: str = "strict", multi_line: bool = False) -> DataFrame:
    """Sparse ``{id, fields: {label: value}}`` records to one wide table over the union of cleaned labels."""
    return normalize_columns(json_values(spark, path, multi_line).select("value.id", "value.fields.*"), style)


CRM_SKIP = {"attributes", "type", "url"}


def _crm_name(name: str) -> str:
    return (name[:-3] if name.endswith("__c") else name).lower()


def crm_flatten(df: DataFrame) -> DataFrame:
    """CRM object exports to flat columns: ``attributes`` dropped, ``__c`` suffixes stripped, each ``X__r``
    relationship expanded one level to ``x_field`` (skipping its type and url), lower case; a missing
    relationship gives empty text in its string columns."""
    cols = []
    for f in df.schema.fields:
        if f.name in CRM_SKIP:
            continue
        if f.name.endswith("__r") and isinstance(f.dataType, StructType):
            base = f.name[:-3].lower()
            for sub in f.dataType.fields:
                if sub.name in CRM_SKIP:
                    continue
                c = F.col(f"`{f.name}`.`{sub.name}`")
                if isinstance(sub.dataType, StringType):
                    c = F.coalesce(c, F.lit(""))
                cols.append(c.alias(f"{base}_{_crm_name(sub.name)}"))
        else:
            cols.append(F.col(f"`{f.name}`").alias(_crm_name(f.name)))
    return df.select(*cols)


GEOMETRY_SCHEMAS = {
    "Point": "array<double>",
    "LineString": "array<array<double>>",
    "MultiLineString": "array<array<array<double>>>",
    "Polygon": "array<array<array<double>>>",
    "MultiPolygon": "array<array<array<array<double>>>>",
}


def geojson_scan(spark: SparkSession, path: str, multi_line: bool = False, properties: list[str] | None = None) -> DataFrame:
    """GeoJSON feature collections to property columns plus ``geometry_type`` and ``point`` (a struct), ``line`` (parts,
    vertices) or ``polygon`` (parts, rings, vertices), decoded by geometry type.

    Without a list of ``properties`` there is a column for each that any feature has; features are then kept under the
    shared checkpoint folder, so that files are parsed once."""
    schema = ("features array<struct<type:string, properties:map<string,string>, "
              "geometry:struct<type:string, coordinates:string>>>")
    fc = spark.read.option("multiLine", multi_line).schema(schema).json(path)
    feats = fc.select(F.explode("features").alias("f"))
    if properties is None:
        feats = pinned(feats)
        properties = [r["k"] for r in feats.select(F.explode(F.map_keys("f.properties")).alias("k")).distinct().collect()]
    coords = F.col("f.geometry.coordinates")
    gtype = F.col("f.geometry.type")
    pt = F.from_json(coords, GEOMETRY_SCHEMAS["Point"])
    line = F.from_json(coords, GEOMETRY_SCHEMAS["LineString"])
    mline = F.from_json(coords, GEOMETRY_SCHEMAS["MultiLineString"])
    poly = F.from_json(coords, GEOMETRY_SCHEMAS["Polygon"])
    mpoly = F.from_json(coords, GEOMETRY_SCHEMAS["MultiPolygon"])
    point = F.when(gtype == "Point", F.struct(pt[0].alias("x"), pt[1].alias("y")))
    lines = (F.when(gtype == "LineString", F.transform(F.array(line), lambda p: F.transform(p, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))
             .when(gtype == "MultiLineString", F.transform(mline, lambda p: F.transform(p, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))))))
    polys = (F.when(gtype == "Polygon", F.transform(F.array(poly), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))))))
             .when(gtype == "MultiPolygon", F.transform(mpoly, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))))
    return feats.select(*[F.col("f.properties").getItem(k).alias(strict_name(k)) for k in sorted(properties)],
                        gtype.alias("geometry_type"), point.alias("point"), lines.alias("line"),
                        polys.alias("polygon"))
