def test_recomputing_the_staging_gives_the_same_numbering(spark):
    # A rerun with another shuffle width stands in for tasks recomputed after a loss.
    from larder.operators.products import stage_barcodes
    from tests import fixtures

    products = fixtures.products(spark)
    first = sorted(map(repr, stage_barcodes(products).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(repr, stage_barcodes(products.repartition(5)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
