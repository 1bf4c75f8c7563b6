"""The stored copies of the splits: small on disk, whole when read back."""

from newsframe.sources.splits import OPEN_FILES, SPLIT_SCHEMA, SplitStore
from tests.conftest import rows


def test_both_copies_are_compressed_and_whole(spark, tmp_path):
    text = 'a "quoted" line\nand another, ' * 50
    made = [(k, k % 2, None, "s", f"t{k}", text, *[text] * 9, scope, split)
            for k, (scope, split) in enumerate((a, b) for a in ("full_dataset", "politics")
                                               for b in ("train", "val", "test"))]
    before = spark.conf.get(OPEN_FILES)
    store = SplitStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame(made, SPLIT_SCHEMA), "key")
    assert spark.conf.get(OPEN_FILES) == before
    for kind in ("parquet", "csv"):
        assert rows(store.read(prefer=(kind,))) == rows(spark.createDataFrame(made, SPLIT_SCHEMA))
    stored = list(tmp_path.glob("store/attempts/*/csv/*/*/part-*"))
    assert stored and all(p.name.endswith(".csv.gz") for p in stored)
