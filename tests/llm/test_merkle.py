"""The manifest against hash trees built one by one. All rows are made up for the tests."""

import hashlib
import zlib

import pytest

from claimflow.llm import jobs
from claimflow.llm.merkle import merkle_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of ``leaves`` and, for each, its steps (left, right) up to the root."""
    nodes, paths, members = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes, members = [digest("".join(nodes[r[0]:r[-1] + 1])) for r in runs], [sum((members[k] for k in r), []) for r in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "zz": 256} | {f"s{i:02}": 1 for i in range(14)}
    rows = [(s, f"Text {i} É" if i % 7 else None, None if i % 5 == 0 else "en", i) for s, n in sizes.items() for i in range(n)]
    rows = [(i * 7919 % 10_007, *row) for i, row in enumerate(rows)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, source string, text string, lang string, n_chars int").repartition(6).write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_documents_equal_trees_built_one_by_one(spark, folder):
    path, rows = folder

    def leaf(doc_id, source, text, lang, n_chars):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    subtrees = [tree([leaf(*r) for r in group]) for group in groups.values()]
    root, above = tree([t[0] for t in subtrees])
    expected = {}
    for group, (subroot, paths), top in zip(groups.values(), subtrees, above):
        for row, steps in zip(group, paths):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[2] is not None
            folded = leaf(*row[:2], row[2].replace("T", "t") if changed else row[2], *row[3:])
            for left, right in steps + top:
                folded = digest(left + folded + right)
            expected[row[0]] = (leaf(*row), subroot, root, digest("".join(a + b for a, b in steps + top)), folded, not changed)
    got = jobs.document_manifest(spark, path).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_repeated_rows_clashing_columns_and_few_leaves(spark):
    schema = "tree string, position long, digest string, lo string, n string, path_ string"
    rows = [(None, None, "aa", "x", "y", "z")] * 3 + [("t", 5, "bb", "x", "y", "z")]
    got = merkle_manifest(spark.createDataFrame(rows, schema)).collect()
    three = digest("aaaaaa")
    assert [(r.tree, r.lo, r.subroot, r.root) for r in sorted(got, key=lambda r: r.tree or "")] == [(None, "x", three, digest(three + "bb"))] * 3 + [("t", "x", "bb", digest(three + "bb"))]
    alone = merkle_manifest(spark.createDataFrame(rows[3:], schema)).first()
    assert alone.subroot == alone.root == "bb" and alone.path == []
    assert merkle_manifest(spark.createDataFrame([], schema)).count() == 0
