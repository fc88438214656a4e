"""larder: product-catalogue and recipe analytics on Spark.

Loads barcode-level product exports and recipe lists into raw, staging and
analytical layers, groups barcodes into logical products by normalized brand
and name, matches recipe ingredients to product ingredient tags, and reports
on duplicates, missing values, quality errors, nutrition-score variants and
ingredient coverage. Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions.
"""
