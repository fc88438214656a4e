from pyspark.sql import functions as F

from larder.functions.expressions import (
    delete_all,
    is_blank,
    normalize_text,
    rounded_percentage,
    trim_spaces,
)


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    assert _one(spark, trim_spaces(F.lit("  Acme　 "))) == "Acme"
    assert _one(spark, trim_spaces(F.lit("\tAcme "))) == "\tAcme"
    assert _one(spark, trim_spaces(F.lit(None).cast("string"))) is None


def test_normalize_lower_cases_with_fixed_exceptions(spark):
    assert _one(spark, normalize_text(F.lit("İ"))) == "i"
    assert _one(spark, normalize_text(F.lit("ΟΔΟΣ"))) == "οδοσ"
    assert _one(spark, normalize_text(F.lit(" ÉCLAIR  Bar "))) == "éclair  bar"


def test_blank_means_null_or_spaces_only(spark):
    assert _one(spark, is_blank(F.lit(None).cast("string"))) is True
    assert _one(spark, is_blank(F.lit("  "))) is True
    assert _one(spark, is_blank(F.lit("\t"))) is False


def test_delete_all_removes_every_occurrence(spark):
    assert _one(spark, delete_all(F.lit("en:green:tea"), "en:")) == "gretea"
    assert _one(spark, delete_all(F.lit("fr:sel"), "en:")) == "fr:sel"


def test_percentage_rounds_half_away_from_zero_on_the_double(spark):
    cases = [(201, 20000, 1.0), (29, 20000, 0.14), (1, 32, 3.13), (1, 8, 12.5), (2, 3, 66.67)]
    for part, total, expected in cases:
        assert _one(spark, rounded_percentage(F.lit(part), F.lit(total))) == expected


def test_percentage_of_nothing_is_null(spark):
    assert _one(spark, rounded_percentage(F.lit(0), F.lit(0))) is None
