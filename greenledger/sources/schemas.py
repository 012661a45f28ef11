"""Declared schemas of the raw tables. The registers are exported as strings, with '' or null for missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def text_schema(columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema from whitespace-separated `columns`, using `StringType` unless set in `type_overrides`."""
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in columns.split()
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


RAW_SCHEMAS = {
    "protected_sites": text_schema(
        """sitecode country_code sitename sitetype date_compilation date_update date_spa spa_legal_reference
        date_prop_sci date_conf_sci date_sac sac_legal_reference explanations areaha lengthkm
        marine_area_percentage documentation quality designation othercharact latitude longitude inspire_id"""
    ),
    "site_boundaries": text_schema("sitecode wkt"),
    "country_areas": text_schema("geo landuse obs_value"),
    "site_impacts": text_schema(
        "sitecode impactcode description intensity pollutioncode occurrence impact_type"
    ),
    "impact_codes": text_schema(
        """code code_edit description_use_for_reporting description_corrected level1_code
        level1_description_use_for_reporting level1_description_corrected"""
    ),
    "site_overlays": text_schema(
        "sitecode nazev rozl area_impact layer site_kind",
        rozl=DoubleType(),
        area_impact=DoubleType(),
    ),
    "tree_register": text_schema(
        """kod stary_kod typ_objektu nazev datum_vyhlaseni datum_zruseni_vyrazeni ochranne_pasmo_typ
        ochranne_pasmo_popis pocet_vyhlaseny pocet_skutecny poznamka souradnice zpusob_urceni_souradnic
        puvod_souradnic kraj okres obec_s_rozsirenou_pusobnosti organ_ochrany_prirody
        dat_ucinnosti_nejnovejsiho_vyhl_predpisu dat_vydani_nejnovejsiho_vyhl_predpisu ostatni_informace"""
    ),
    "tree_centroids": text_schema("kod"),
    "tree_pages": text_schema(
        "fetch_id page_kind page_ref fetched_at html",
        fetch_id=LongType(),
        fetched_at=TimestampType(),
    ),
    "municipalities": text_schema(
        "stromy_key obec_s_rozsirenou_pusobnosti obec okres kraj"
    ),
    "municipality_points": text_schema("gps_key lat_obec long_obec"),
    "facilities": text_schema("icp nazev_provozovny jtskx jtsky wgs84x wgs84y"),
    "pollutant_releases": text_schema(
        "icp nazev_provozovny nazev_typu_uniku nazev_latky mnozstvi_celkem rok reported_at",
        rok=IntegerType(),
        reported_at=TimestampType(),
    ),
}

# CSV does not distinguish null from ''. The difference matters in these columns, so empty fields are read as null:
# a failed fetch must not be mistaken for an empty page.
EMPTY_MEANS_NULL = {"tree_pages": ["html"]}
