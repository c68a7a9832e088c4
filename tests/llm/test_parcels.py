"""Tests that BucketExchange delivers records to their buckets in one or more passes."""

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.llm import parcels
from fleetsift.llm.parcels import PAYLOAD_SCHEMA, BucketExchange, deserialize_records

NUMBER = pa.schema({"number": pa.int64()})


@pytest.mark.parametrize(
    ("buckets", "legs"), [(1, 1), (6, 1), (7, 2), (36, 2), (200, 3)]
)
def test_each_pass_processes_a_balanced_subset_of_complete_buckets(
    spark, monkeypatch, buckets, legs
):
    monkeypatch.setattr(parcels, "_FAN_OUT", 6)
    exchange = BucketExchange(NUMBER, buckets)
    numbers = np.arange(2000)
    payload_batches = [
        exchange.pack([chunk], chunk % buckets) for chunk in np.split(numbers, 4)
    ]
    buckets_per_pass = []

    def validate_pass(shuffled_df, names):
        payload_table = shuffled_df.toArrow()
        numbers_by_bucket = {}
        for row_index, bucket in enumerate(payload_table["bucket"].to_pylist()):
            numbers_by_bucket.setdefault(bucket, []).extend(
                deserialize_records(
                    payload_table["parcel"].slice(row_index, 1), NUMBER
                )["number"].to_pylist()
            )
        assert numbers_by_bucket.keys() == {row.bucket for row in names.collect()}
        assert all(
            sorted(bucket_values) == list(range(bucket, len(numbers), buckets))
            for bucket, bucket_values in numbers_by_bucket.items()
        )
        buckets_per_pass.append(len(numbers_by_bucket))
        return names

    payload_df = spark.createDataFrame(
        pa.Table.from_batches(payload_batches), PAYLOAD_SCHEMA
    )
    result_df = exchange.in_waves(
        payload_df, validate_pass, names=spark.range(buckets).toDF("bucket")
    )
    assert sorted(row.bucket for row in result_df.collect()) == list(range(buckets))
    assert (
        len(buckets_per_pass) == legs and max(buckets_per_pass) <= 1.2 * buckets / legs
    )
