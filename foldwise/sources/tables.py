"""Input table schemas and Parquet read/write helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources.filesystem import exists
from foldwise.sources.versions import VersionedTable

# Indicator columns for the bank's 24 products, in schema order.
BANK_PRODUCTS = (
    "ind_ahor_fin_ult1",
    "ind_aval_fin_ult1",
    "ind_cco_fin_ult1",
    "ind_cder_fin_ult1",
    "ind_cno_fin_ult1",
    "ind_ctju_fin_ult1",
    "ind_ctma_fin_ult1",
    "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1",
    "ind_deco_fin_ult1",
    "ind_deme_fin_ult1",
    "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1",
    "ind_fond_fin_ult1",
    "ind_hip_fin_ult1",
    "ind_plan_fin_ult1",
    "ind_pres_fin_ult1",
    "ind_reca_fin_ult1",
    "ind_tjcr_fin_ult1",
    "ind_valo_fin_ult1",
    "ind_viv_fin_ult1",
    "ind_nomina_ult1",
    "ind_nom_pens_ult1",
    "ind_recibo_ult1",
)

SCHEMAS = {
    "listings": """
        listing_id bigint, created string, manager_id string, building_id string, display_address string,
        street_address string, latitude double, longitude double, bedrooms bigint, bathrooms double,
        price bigint, description string, features array<string>, photos array<string>, time_stamp bigint,
        interest_level string""",
    "bank_snapshots": """
        ncodpers bigint, fecha_dato date, ind_empleado string, pais_residencia string, sexo string, age string,
        fecha_alta date, ind_nuevo string, antiguedad string, indrel string, indrel_1mes string,
        tiprel_1mes string, indresi string, indext string, conyuemp string, canal_entrada string,
        indfall string, tipodom string, nomprov string, ind_actividad_cliente string, renta string,
        segmento string, """
    + ", ".join(f"{product} int" for product in BANK_PRODUCTS),
    "shop_transactions": """
        transaction_id bigint, client_id bigint, transaction_date string, store_id bigint, number_of_emi int,
        purchased_in_sale string, var1 int, var2 int, var3 int, gender string, dob string,
        referred_friend string, sales_executive_id string, sales_executive_category string,
        lead_source_category string, payment_mode string, product_category string, transaction_amount double""",
    "flat_deals": """
        deal_id bigint, deal_date date, full_sq double, life_sq double, kitch_sq double, floor_no double,
        max_floor double, num_room double, build_year double, state_code double, material double,
        metro_km_avto double, sub_area string, product_type string, ecology string, price_doc double""",
    "devices": """
        line_no bigint, device_id bigint, phone_brand string, device_model string, gender string, age int,
        demo_group string""",
    "device_events": """
        event_id bigint, device_id bigint, event_time timestamp_ntz, longitude double, latitude double""",
    "app_events": "event_id bigint, app_id bigint, is_active boolean",
    "app_labels": "app_id bigint, label_id bigint, category string",
    "question_pairs": "pair_id bigint, question1 string, question2 string, is_duplicate int",
    "loan_applications": """
        loan_id string, gender string, married string, dependents string, education string,
        self_employed string, applicant_income int, coapplicant_income int, loan_amount int,
        loan_amount_term int, credit_history int, property_area string, loan_status string""",
    "outlet_products": """
        item_identifier string, outlet_identifier string, item_weight double, item_fat_content string,
        item_visibility double, item_type string, item_mrp double, outlet_establishment_year int,
        outlet_size string, outlet_location_type string, outlet_type string, item_outlet_sales double""",
    "submissions": """
        file_name string, listing_id bigint, low double, medium double, high double, deal_id bigint,
        price_doc double, ncodpers bigint, added_products string""",
}


def get_table_schema(table: str, without: Iterable[str] = ()) -> StructType:
    """Return the declared schema of an input table, excluding the columns in ``without``."""
    excluded = set(without)
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.name not in excluded
        ]
    )


def get_versioned_table(
    spark: SparkSession, data_dir: str, table: str
) -> VersionedTable:
    """Return the versioned table at ``<data_dir>/<table>.parquet``, which may be a file or a directory.

    Tables not declared in ``SCHEMAS`` use the schema stored in their files.
    """
    return VersionedTable(
        spark,
        f"{data_dir}/{table}.parquet",
        get_table_schema(table) if table in SCHEMAS else None,
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the latest version of a table, with all commits applied. See :func:`get_versioned_table`."""
    return get_versioned_table(spark, data_dir, table).read()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``path`` for change detection."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def fingerprint_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Fingerprint a table's data files and commits with :func:`fingerprint_files`.

    The fingerprint changes whenever the result of :func:`read_table` may have changed.
    """
    versioned_table = get_versioned_table(spark, data_dir, table)
    return "; ".join(
        fingerprint_files(spark, path)
        for path in (versioned_table.path, versioned_table.commits)
        if exists(spark, path)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions, so that all cores are used."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_table(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads back the whole table.

    For partitioned tables, ``replace`` uses dynamic partition overwrite: only partitions present in ``df`` are replaced.
    """
    writer = df.write.mode(get_save_mode(replace))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or metrics, with a size known to the query planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
