"""Medication reports: prescription counts, the catalogue and default variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.text import fold, min_spelling
from careops.sources.tables import Tables


def _rx_per_variant(tables: Tables) -> DataFrame:
    """Distinct prescriptions counted per variant.

    Rows of one rx_id are copies, so two columns tell them apart. One variant
    can hold a large share of all prescriptions; the count per variant is
    combined map-side before its shuffle.
    """
    return (tables["prescription"].select("rx_id", "variant_id").distinct()
            .groupBy("variant_id").agg(F.count(F.lit(1)).alias("_n")))


def prescriptions_per_medication(tables: Tables) -> DataFrame:
    """Prescriptions per medication across its variants; zeros kept, highest first.

    Prescriptions are counted per variant first, so the hot variant of a
    skewed table collapses to one row before any join.
    """
    variants = tables["medication_variant"].select("variant_id", "med_id").distinct()
    per_med = (_rx_per_variant(tables).join(variants, "variant_id")
               .groupBy("med_id").agg(F.sum("_n").alias("_n")))
    meds = tables["medication"].select("med_id", "med_name").distinct()
    return (meds.join(per_med, "med_id", "left")
            .select("med_id", "med_name",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("prescriptions_count"))
            .orderBy(F.desc("prescriptions_count"), "med_id"))


def medications_prescribed_over(tables: Tables, count: int = 2) -> DataFrame:
    """Medications prescribed strictly more than ``count`` times."""
    return prescriptions_per_medication(tables).where(F.col("prescriptions_count") > count)


def top_medications(tables: Tables, n: int = 10) -> DataFrame:
    """The n most prescribed medication names; names equal up to case and accents count together."""
    variants = tables["medication_variant"].select("variant_id", "med_id").distinct()
    meds = tables["medication"].select("med_id", "med_name").distinct()
    per_med = (_rx_per_variant(tables).join(variants, "variant_id")
               .groupBy("med_id").agg(F.sum("_n").alias("_n")))
    return (per_med.join(meds, "med_id")
            .groupBy(fold("med_name").alias("_k"))
            .agg(min_spelling("med_name").alias("med_name"),
                 F.sum("_n").cast("bigint").alias("times_prescribed"))
            .select("med_name", "times_prescribed")
            .orderBy(F.desc("times_prescribed"), "med_name")
            .limit(n))


def medication_catalog(tables: Tables) -> DataFrame:
    """One row per medication variant with form and strength; medications without variants kept."""
    meds = tables["medication"].select("med_id", "med_name", "notes")
    variants = tables["medication_variant"].select("med_id", "form_id", "strength")
    forms = tables["medication_form"].select("form_id", "form_name")
    return (meds.join(variants, "med_id", "left").join(forms, "form_id", "left")
            .select("med_id", "med_name", "form_name", "strength", "notes")
            .distinct()
            .orderBy("med_name", "med_id", "form_name", "strength"))


def default_variants(tables: Tables, meds=None) -> DataFrame:
    """Per medication, its lowest variant_id and that variant's strength (NULL when none).

    ``meds`` chooses medications (a list or DataFrame of med_id; all when None).
    """
    m = tables["medication"].select("med_id").distinct()
    if meds is not None:
        keys = (meds.select("med_id") if isinstance(meds, DataFrame)
                else tables.spark.createDataFrame([(int(x),) for x in meds], "med_id bigint"))
        m = m.join(keys, "med_id", "left_semi")
    first = (tables["medication_variant"]
             .groupBy("med_id")
             .agg(F.min_by(F.struct("variant_id", "strength"),
                           F.struct("variant_id", "strength")).alias("_v")))
    return (m.join(first, "med_id", "left")
            .select("med_id", F.col("_v.variant_id").alias("variant_id"),
                    F.col("_v.strength").alias("strength")))


# Check SQL (DuckDB, tables registered as views under their names).

PRESCRIPTIONS_PER_MEDICATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM prescription),
     v AS (SELECT DISTINCT variant_id, med_id FROM medication_variant),
     n AS (SELECT v.med_id, count(*) AS c FROM r JOIN v ON v.variant_id = r.variant_id GROUP BY v.med_id)
SELECT m.med_id, m.med_name, CAST(coalesce(n.c, 0) AS BIGINT) AS prescriptions_count
FROM (SELECT DISTINCT med_id, med_name FROM medication) m LEFT JOIN n ON n.med_id = m.med_id
ORDER BY prescriptions_count DESC, med_id
"""

MEDICATIONS_PRESCRIBED_OVER_SQL = (
    f"SELECT * FROM ({PRESCRIPTIONS_PER_MEDICATION_SQL}) x WHERE prescriptions_count > 2")

TOP_MEDICATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM prescription),
     v AS (SELECT DISTINCT variant_id, med_id FROM medication_variant),
     m AS (SELECT DISTINCT med_id, med_name FROM medication)
SELECT min(m.med_name) AS med_name, CAST(count(*) AS BIGINT) AS times_prescribed
FROM r JOIN v ON v.variant_id = r.variant_id JOIN m ON m.med_id = v.med_id
GROUP BY strip_accents(lower(m.med_name))
ORDER BY times_prescribed DESC, med_name LIMIT 10
"""

MEDICATION_CATALOG_SQL = """
SELECT DISTINCT m.med_id, m.med_name, f.form_name, v.strength, m.notes
FROM medication m
LEFT JOIN medication_variant v ON v.med_id = m.med_id
LEFT JOIN medication_form f ON f.form_id = v.form_id
ORDER BY med_name, med_id, form_name, strength
"""

DEFAULT_VARIANTS_SQL = """
WITH f AS (SELECT med_id, min(variant_id) AS variant_id FROM medication_variant GROUP BY med_id)
SELECT m.med_id, f.variant_id,
       (SELECT min(v.strength) FROM medication_variant v
        WHERE v.med_id = m.med_id AND v.variant_id = f.variant_id) AS strength
FROM (SELECT DISTINCT med_id FROM medication) m LEFT JOIN f ON f.med_id = m.med_id
"""
