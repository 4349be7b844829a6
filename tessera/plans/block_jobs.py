"""Block-store jobs over ``uploads``, ``file_catalog`` and ``stored_blocks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import blocks as bl
from tessera.operators.common import materialize
from tessera.session import new_run_dir
from tessera.sinks.files import write_table
from tessera.sources.tables import read_table


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploads").select("file_name", "size", "content")


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_catalog")


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_blocks")


def uploads_chunk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cuts every upload into 100-byte blocks, writes the blocks and a
    manifest (with a null-number row per empty file), returns the blocks."""
    out = new_run_dir(spark, "uploads_chunk")
    files = _uploads(spark, base_dir)
    write_table(bl.chunk_files(files), f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    write_table(bl.manifest(files, blocks), f"{out}/manifest")
    return blocks


def files_reassemble(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.reassemble_files(_catalog(spark, base_dir), _stored(spark, base_dir))


def blocks_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blocks_audit(_catalog(spark, base_dir), _stored(spark, base_dir))


def block_scrub(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.replica_states(_catalog(spark, base_dir), _stored(spark, base_dir))


def under_replicated_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.under_replicated(_catalog(spark, base_dir), _stored(spark, base_dir))


def blocks_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the repaired store and the list of lost blocks; returns the store."""
    out, catalog = new_run_dir(spark, "blocks_repair"), _catalog(spark, base_dir)
    repaired = materialize(bl.repaired_store(catalog, _stored(spark, base_dir)), f"{out}/blocks")
    bl.lost_blocks(catalog, repaired).write.parquet(f"{out}/lost")
    return repaired


def datanode_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.datanode_usage(_stored(spark, base_dir))


def duplicate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.duplicate_uploads(_uploads(spark, base_dir))


# DuckDB statements computing the same results from the tables, used by the
# tests as an independent statement of each job.
_EXPECTED = """
expected AS (
  SELECT file_name, b.number AS number, b.sha256 AS sha256, b.replicas AS replicas
  FROM (SELECT file_name, unnest(blocks) AS b FROM file_catalog)
), reports AS (
  SELECT datanode_id, file_name, number, sha256(content) AS h, content FROM stored_blocks
)"""

_REPLICAS = f"""
{_EXPECTED}, assigned AS (
  SELECT DISTINCT file_name, number, sha256, unnest(replicas) AS datanode_id FROM expected
), stored AS (SELECT datanode_id, file_name, number, list(h) AS hashes FROM reports GROUP BY ALL),
states AS (
  SELECT COALESCE(a.datanode_id, s.datanode_id) AS datanode_id, COALESCE(a.file_name, s.file_name) AS file_name,
         COALESCE(a.number, s.number) AS number,
         CASE WHEN a.file_name IS NULL THEN 'orphan' WHEN s.file_name IS NULL THEN 'missing'
              WHEN list_contains(s.hashes, a.sha256) THEN 'ok' ELSE 'corrupt' END AS status
  FROM assigned a FULL OUTER JOIN stored s
    ON a.datanode_id = s.datanode_id AND a.file_name = s.file_name AND a.number = s.number
)"""

BLOCK_SCRUB_SQL = f"WITH {_REPLICAS} SELECT * FROM states"

BLOCKS_REPAIR_SQL = f"""
WITH {_REPLICAS}, good AS (
  SELECT r.file_name, r.number, any_value(r.content) AS content
  FROM reports r JOIN expected e ON r.file_name = e.file_name AND r.number = e.number AND r.h = e.sha256
  GROUP BY 1, 2
)
SELECT datanode_id, file_name, number, content, status <> 'ok' AS copied
FROM states JOIN good USING (file_name, number) WHERE status <> 'orphan'
"""

UNDER_REPLICATED_BLOCKS_SQL = f"""
WITH {_REPLICAS}
SELECT file_name, number, COUNT(*) AS wanted,
       list_sort(COALESCE(list(datanode_id) FILTER (WHERE status = 'ok'), [])) AS sources,
       list_sort(COALESCE(list(datanode_id) FILTER (WHERE status <> 'ok'), [])) AS targets
FROM states WHERE status <> 'orphan' GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE status = 'ok') < COUNT(*)
"""

BLOCKS_AUDIT_SQL = f"""
WITH {_EXPECTED}, exp1 AS (SELECT DISTINCT file_name, number, sha256 FROM expected),
per_node AS (
  SELECT r.datanode_id, r.file_name, r.number, bool_or(COALESCE(r.h = e.sha256, false)) AS good
  FROM reports r LEFT JOIN exp1 e USING (file_name, number) GROUP BY ALL
), per_block AS (
  SELECT file_name, number, COUNT(*) FILTER (WHERE good) AS good_copies,
         COUNT(*) FILTER (WHERE NOT good) AS bad_copies
  FROM per_node GROUP BY ALL
)
SELECT COALESCE(e.file_name, b.file_name) AS file_name, COALESCE(e.number, b.number) AS number,
       CASE WHEN e.file_name IS NULL THEN 'orphan' WHEN b.file_name IS NULL THEN 'missing'
            WHEN b.good_copies = 0 THEN 'corrupt' ELSE 'ok' END AS status,
       COALESCE(b.good_copies, 0) AS good_copies, COALESCE(b.bad_copies, 0) AS bad_copies
FROM exp1 e FULL OUTER JOIN per_block b ON e.file_name = b.file_name AND e.number = b.number
"""

DATANODE_USAGE_SQL = """
WITH per_block AS (
  SELECT datanode_id, file_name, number, max(octet_length(content)) AS len FROM stored_blocks GROUP BY ALL
)
SELECT datanode_id, COUNT(*) AS blocks, CAST(SUM(len) AS BIGINT) AS bytes, COUNT(DISTINCT file_name) AS files
FROM per_block GROUP BY 1
"""

DUPLICATE_UPLOADS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content) AS size, COUNT(*) AS copies,
       list_sort(list(file_name)) AS file_names
FROM uploads WHERE octet_length(content) > 0 GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

FILES_REASSEMBLE_SQL = f"""
WITH {_EXPECTED}, good AS (
  SELECT r.file_name, r.number, any_value(r.content) AS content
  FROM reports r JOIN expected e ON e.file_name = r.file_name AND e.number = r.number AND r.h = e.sha256
  GROUP BY ALL
), per_file AS (
  SELECT c.file_name, c.size, c.sha256 AS catalog_sha256,
         (SELECT COUNT(*) FROM expected e WHERE e.file_name = c.file_name) AS n_expected,
         (SELECT COUNT(*) FROM good g WHERE g.file_name = c.file_name) AS n_good,
         (SELECT list(g.content ORDER BY g.number) FROM good g WHERE g.file_name = c.file_name) AS parts
  FROM file_catalog c
), joined AS (
  SELECT file_name, size, catalog_sha256, n_good = n_expected AS complete,
         CASE WHEN n_good = n_expected THEN
              CASE WHEN len(parts) = 0 OR parts IS NULL THEN ''::BLOB
                   ELSE list_reduce(parts, lambda a, b: a || b) END END AS content
  FROM per_file
)
SELECT file_name, size, complete, content, sha256(content) AS sha256, sha256(content) = catalog_sha256 AS hash_ok
FROM joined
"""

# Blocks cut from the hexadecimal form of the content (two digits per byte).
UPLOADS_CHUNK_SQL = """
WITH numbered AS (
  SELECT file_name, hex(content) AS hx,
         unnest(range(0, CAST(ceil(octet_length(content) / 100.0) AS BIGINT))) AS number
  FROM uploads
), pieces AS (
  SELECT file_name, number, from_hex(substring(hx, number * 200 + 1, 200)) AS content FROM numbered
)
SELECT file_name, CAST(number AS INTEGER) AS number, CAST(octet_length(content) AS BIGINT) AS size, content,
       sha256(content) AS sha256
FROM pieces
"""
