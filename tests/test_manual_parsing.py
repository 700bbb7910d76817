"""Tests for parsing many manuals in a single task. All files, including the malformed one, are synthetic."""

import pyarrow as pa

from casewright.manuals.xml_trees import parse_trees, find_tree_errors


def test_parse_trees_bounds_task_memory_in_untuned_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    files_df = session.range(300).selectExpr(
        "concat('manuals/set/', id, '/tree.xml') as file_path",
        "concat('<tree><title>', repeat('x', 100000), if(id = 7, '', '</title></tree>')) as content",
    )
    trees_df = parse_trees(
        files_df,
        "tree.xml",
        "title",
        "held: bigint",
        lambda _: [{"held": pa.total_allocated_bytes()}],
    )
    allocated_bytes = [
        row.held
        for row in trees_df.selectExpr("explode(tree.nodes.held) as held").collect()
    ]
    assert len(allocated_bytes) == 299
    assert max(allocated_bytes) - min(allocated_bytes) < 10 * 2**20
    assert [row.path for row in find_tree_errors(trees_df, "tree.xml").collect()] == [
        "manuals/set/7/tree.xml"
    ]
