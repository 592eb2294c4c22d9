from corpus_pipeline import drop_near_copies, mask_secrets
from faultline.llm.secrets import MASK


def test_rows_are_told_apart_without_their_ids(spark):
    # Made-up texts and credentials, for this test only.
    one, two, three = (" ".join(f"{w}{k}" for k in range(50)) for w in ("road", "river", "house"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, three)], key=str)
    docs = spark.createDataFrame([(None, "password='Qx7hunter2'"), (3, "password='Zk81river'"), (3, "no secret")], "doc_id bigint, text string")
    assert sorted(r.text for r in mask_secrets(spark, docs, "").collect()) == ["no secret", f"password='{MASK}'", f"password='{MASK}'"]
