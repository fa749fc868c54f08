"""Read GeoJSON boundary files and write GeoJSON features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.operators.ordering import OrderedGroups
from roadtally.schemas import GEOMETRY_SCHEMA
from roadtally.sources import filesystem
from roadtally.sources.json_objects import read_json_objects, read_text_pieces
from roadtally.sources.workspace import materialize, materialize_with_metric

FEATURE_MEMBERS = f"properties struct<fid string, code string, nom string>, geometry {GEOMETRY_SCHEMA.simpleString()}"

# After splitting on "Feature", a fragment must end with the start of the next feature or the final closing brace.
_PIECE_ENDING = r'(?:\{[^{}]*"type"\s*:|\})\s*\z'


def _parse_feature(text: Column) -> Column:
    schema = f"type string, {FEATURE_MEMBERS}, unreadable string"
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": "unreadable"})


def _read_features_by_delimiter(spark: SparkSession, path: str) -> DataFrame | None:
    """Read features without a shuffle. Return None unless each feature's type precedes its nested members.

    The text is split on ``"Feature"``. Each fragment then starts with the remainder of one feature, and the JSON
    parser stops at that feature's end. The first fragment is checked up front to reject unsupported layouts early.
    """
    text = F.col("value")
    fragments = read_text_pieces(spark, path, '"Feature"').withColumn(
        "ends", text.rlike(_PIECE_ENDING)
    )
    if not any(row.ends for row in fragments.select("ends").take(1)):
        return None
    feature = _parse_feature(F.concat(F.lit('{"type": "Feature"'), text))
    fragments = fragments.withColumns(
        {"is_preamble": text.rlike(r"^\s*\{"), "feature": feature}
    ).drop("value")
    validity_check = F.expr(
        "every(ends AND (is_preamble OR feature.unreadable IS NULL)) AND some(NOT is_preamble)"
    )
    fragments, is_valid = materialize_with_metric(fragments, validity_check)
    return fragments.filter("NOT is_preamble") if is_valid else None


def _read_features_by_depth(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a file with any layout, skipping a collection's other objects, such as its ``crs``."""
    objects = (
        read_json_objects(spark, path, "features")
        .withColumn("feature", _parse_feature(F.col("json")))
        .drop("json")
    )
    is_feature = "coalesce(feature.type = 'Feature', feature.properties IS NOT NULL OR feature.geometry IS NOT NULL)"
    is_malformed = f"feature IS NULL OR feature.unreadable IS NOT NULL OR NOT (nested OR {is_feature})"
    objects, malformed_count = materialize_with_metric(
        objects, F.expr(f"count_if({is_malformed})")
    )
    if malformed_count:
        raise InputError(
            f"The boundary file {path} is not a GeoJSON feature collection."
        )
    return objects.filter(is_feature)


def scan_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into one row of ``fid``, ``code``, ``nom`` and ``geometry`` per feature.

    Files are split across tasks regardless of layout, even single-line files. A missing ``fid`` defaults to the
    feature's zero-based position across all files, ordered by file name. A duplicate ``fid`` raises ``InputError``.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"The boundary file {path} does not exist.")
    features = _read_features_by_delimiter(spark, filesystem.escape_glob(path))
    if features is None:
        features = _read_features_by_depth(spark, filesystem.escape_glob(path))
    features = features.withColumn(
        "fid", F.expr("try_cast(feature.properties.fid AS bigint)")
    )
    if invalid_row := _find_invalid_fid(features):
        indexed = (
            OrderedGroups.of(features, [], ["file", "split", "place"])
            .with_position("position")
            .result()
        )
        features = materialize(
            indexed.withColumn("fid", F.expr("coalesce(fid, position - 1)"))
        )
        invalid_row = _find_invalid_fid(features)
    if invalid_row:
        raise InputError(
            f"Several features of the boundary file {path} have the fid or the position {invalid_row.fid}."
        )
    return features.select(
        "fid", "feature.properties.code", "feature.properties.nom", "feature.geometry"
    )


def _find_invalid_fid(features: DataFrame) -> Row | None:
    """Return a row with a null or duplicate ``fid``, or None if there is none."""
    return features.groupBy("fid").count().filter("fid IS NULL OR count > 1").first()


def _to_unclosed_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON without the closing brace, so that pre-serialized JSON can be appended."""
    return F.regexp_replace(
        F.to_json(struct_col, {"ignoreNullFields": "false"}), r"\}\z", ""
    )


def build_geometry_json(geometry_type: Column, coordinates: Column) -> Column:
    """Build a single-line GeoJSON geometry. ``coordinates`` must be a valid JSON string."""
    prefix = _to_unclosed_json(F.struct(geometry_type.alias("type")))
    return F.concat(
        prefix,
        F.lit(',"coordinates":'),
        F.regexp_replace(coordinates, "[\r\n]", " "),
        F.lit("}"),
    )


def build_feature_json(
    feature_id: Column | str, properties: Sequence[Column | str], geometry: Column | str
) -> Column:
    """Build a single-line GeoJSON feature. ``geometry`` is a JSON string or null; null properties are kept."""
    feature_struct = F.named_struct(
        F.lit("type"),
        F.lit("Feature"),
        F.lit("properties"),
        F.struct(*properties),
        F.lit("id"),
        feature_id,
    )
    return F.concat(
        _to_unclosed_json(feature_struct),
        F.lit(',"geometry":'),
        F.coalesce(geometry, F.lit("null")),
        F.lit("}"),
    )


def write_features(
    features: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with the ``feature`` column as UTF-8 lines, and read the result back."""
    spark = features.sparkSession
    lines = features.select("feature", *partition_by)
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.save(path, format="text", partitionBy=list(partition_by) or None)
    if partition_by and not filesystem.find(spark, path, "*=*"):
        return lines.limit(0)
    return spark.read.schema(lines.schema).text(filesystem.escape_glob(path))
