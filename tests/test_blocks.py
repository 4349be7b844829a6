"""Chunking, reassembly and audits on small hand-made files."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import blocks as bl

FILE_SCHEMA = "file_name string, size bigint, content binary"
CATALOG_SCHEMA = (
    "file_name string, size bigint, sha256 string, created_at timestamp, "
    "blocks array<struct<number:int,size:bigint,sha256:string,replicas:array<string>>>"
)
STORED_SCHEMA = "datanode_id string, file_name string, number int, content binary, stored_at timestamp"


def files(spark, contents):
    return spark.createDataFrame([(n, len(c), bytearray(c)) for n, c in contents.items()], FILE_SCHEMA)


CONTENTS = {
    "empty": b"",
    "hundred": bytes(range(100)),
    "hundred_one": bytes(range(101)),
    "text": ("é" * 60 + "x" * 175).encode("utf-8"),
}


def test_chunk_sizes_and_round_trip(spark):
    blocks = bl.chunk_files(files(spark, CONTENTS)).collect()
    sizes = {}
    for b in sorted(blocks, key=lambda b: (b.file_name, b.number)):
        sizes.setdefault(b.file_name, []).append(b.size)
        assert b.sha256 == hashlib.sha256(bytes(b.content)).hexdigest()
    assert sizes == {"hundred": [100], "hundred_one": [100, 1], "text": [100, 100, 95]}
    for name, content in CONTENTS.items():
        parts = sorted((b for b in blocks if b.file_name == name), key=lambda b: b.number)
        assert b"".join(bytes(p.content) for p in parts) == content


def test_manifest_keeps_empty_files(spark):
    f = files(spark, CONTENTS)
    m = bl.manifest(f, bl.chunk_files(f)).where(F.col("number").isNull()).collect()
    assert [r.file_name for r in m] == ["empty"]


def _catalog_and_store(spark, damage=True):
    f = files(spark, CONTENTS)
    chunks = bl.chunk_files(f).collect()
    nodes = ["n1", "n2", "n3"]
    catalog_rows, stored = [], []
    for name, content in CONTENTS.items():
        own = sorted((c for c in chunks if c.file_name == name), key=lambda c: c.number)
        catalog_rows.append((name, len(content), hashlib.sha256(content).hexdigest(), None,
                             [(c.number, c.size, c.sha256, nodes) for c in own]))
        for c in own:
            for n in nodes:
                stored.append((n, name, c.number, bytearray(c.content), None))
    if damage:
        # Drop every copy of one block, corrupt every copy of another, add an orphan.
        stored = [s for s in stored if not (s[1] == "text" and s[2] == 1)]
        stored = [(s[0], s[1], s[2], bytearray(b"bad") if s[1] == "hundred_one" and s[2] == 1 else s[3], None) for s in stored]
        stored.append(("n1", "ghost", 0, bytearray(b"x"), None))
        stored.append(("n2", "hundred", 0, bytearray(b"also bad"), None))
    catalog = spark.createDataFrame(catalog_rows, CATALOG_SCHEMA)
    return catalog, spark.createDataFrame(stored, STORED_SCHEMA)


def test_reassemble_round_trip(spark):
    catalog, stored = _catalog_and_store(spark, damage=False)
    got = {r.file_name: r for r in bl.reassemble_files(catalog, stored).collect()}
    for name, content in CONTENTS.items():
        assert got[name].complete and bytes(got[name].content) == content and got[name].hash_ok


def test_reassemble_and_audit_report_damage(spark):
    catalog, stored = _catalog_and_store(spark)
    got = {r.file_name: r for r in bl.reassemble_files(catalog, stored).collect()}
    assert not got["text"].complete and got["text"].content is None and got["text"].hash_ok is None
    assert not got["hundred_one"].complete
    assert got["hundred"].complete and got["empty"].complete and bytes(got["empty"].content) == b""
    audit = {(r.file_name, r.number): (r.status, r.good_copies, r.bad_copies) for r in bl.blocks_audit(catalog, stored).collect()}
    assert audit[("text", 1)] == ("missing", 0, 0)
    assert audit[("hundred_one", 1)] == ("corrupt", 0, 3)
    assert audit[("ghost", 0)] == ("orphan", 0, 1)
    assert audit[("hundred", 0)] == ("ok", 3, 0)
    under = {(r.file_name, r.number): (r.wanted, r.sources, r.targets) for r in bl.under_replicated(catalog, stored).collect()}
    assert under[("text", 1)] == (3, [], ["n1", "n2", "n3"])
    assert ("hundred", 0) not in under
    assert under[("hundred_one", 1)] == (3, [], ["n1", "n2", "n3"])
    scrub = {(r.datanode_id, r.file_name, r.number): r.status for r in bl.replica_states(catalog, stored).collect()}
    assert scrub[("n1", "ghost", 0)] == "orphan" and scrub[("n2", "hundred", 0)] == "ok"


def test_datanode_usage_counts_repeats_once(spark):
    stored = spark.createDataFrame([
        ("n1", "a", 0, bytearray(b"12345"), None), ("n1", "a", 0, bytearray(b"123"), None),
        ("n1", "b", 0, bytearray(b"1"), None), ("n2", "a", 0, bytearray(b"12"), None),
    ], STORED_SCHEMA)
    got = {r.datanode_id: (r.blocks, r.bytes, r.files) for r in bl.datanode_usage(stored).collect()}
    assert got == {"n1": (2, 6, 2), "n2": (1, 2, 1)}


def test_duplicate_uploads(spark):
    f = files(spark, {"b": b"same", "a": b"same", "c": b"other", "e1": b"", "e2": b""})
    rows = bl.duplicate_uploads(f).collect()
    assert [(r.size, r.copies, r.file_names) for r in rows] == [(4, 2, ["a", "b"])]
    assert rows[0].sha256 == hashlib.sha256(b"same").hexdigest()


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.text(alphabet="abcxyz", min_size=1, max_size=5), st.binary(max_size=450), max_size=5))
def test_reassembly_undoes_chunking(spark, contents):
    if not contents:
        return
    f = files(spark, contents)
    blocks = bl.chunk_files(f).collect()
    catalog_rows, stored = [], []
    for name, content in contents.items():
        own = sorted((b for b in blocks if b.file_name == name), key=lambda b: b.number)
        assert [b.size for b in own] == [min(100, len(content) - 100 * i) for i in range(len(own))]
        catalog_rows.append((name, len(content), hashlib.sha256(content).hexdigest(), None,
                             [(b.number, b.size, b.sha256, ["n1"]) for b in own]))
        stored += [("n1", name, b.number, bytearray(b.content), None) for b in own]
    catalog = spark.createDataFrame(catalog_rows, CATALOG_SCHEMA)
    got = {r.file_name: r for r in bl.reassemble_files(catalog, spark.createDataFrame(stored, STORED_SCHEMA)).collect()}
    assert {n: bytes(r.content) for n, r in got.items()} == contents
    assert all(r.complete and r.hash_ok for r in got.values())
