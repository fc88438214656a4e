from larder.__main__ import main
from larder.sources import layers
from tests import fixtures


def test_commands_build_and_report(spark, tmp_path, capsys):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    root = str(tmp_path / "store")
    args = ["--products", products_path, "--recipes", recipes_path, "--root", root]
    assert main(["extract", *args], spark=spark) == 0
    assert main(["transform", "--root", root], spark=spark) == 0
    assert main(["analysis", "--root", root], spark=spark) == 0
    printed = capsys.readouterr().out
    assert "staging_layer.barcodes" in printed and "unmatched_ingredients" in printed
    assert layers.read_reports(spark, root, ["top_duplicate_groups"])["top_duplicate_groups"].count() == 3
