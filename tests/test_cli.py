"""End-to-end CLI tests, from rebuilding an index to searching a restored one."""

import json

import pytest

from siftwell import SearchIndex, Writer
from siftwell.__main__ import main
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import write_table


def run(*arguments):
    main(list(map(str, arguments)))


def test_rebuild_follow_export_restore_and_search(spark, make_tables, tmp_path):
    store_objects = [
        {"tenant": "shop", "id": object_id, "properties": {"text": text}}
        for object_id, text in {"a": "red hat", "b": "red shoe"}.items()
    ]
    source = make_tables(apps=[{"tenant": "shop"}], store_objects=store_objects).path
    index, feed, export, restored, calls, output = (
        tmp_path / name for name in "index feed export restored calls output".split()
    )
    feed.mkdir()
    write_table(
        feed, "object_changes", [{"seq": 1, "op": "unindex", "app": "shop", "id": "a"}]
    )
    # The last two calls written to the file are intentionally malformed.
    requests = [
        {"search_id": 1, "api": "query", "query_text": "red AND (hat OR sho*)"},
        {"search_id": 2, "api": "query", "page_no": "x"},
    ]
    calls.write_text("\n".join([*map(json.dumps, requests), "{broken"]))

    run("rebuild", "--source", source, "--index", index, "--app", " shop")
    run("follow", "--index", index, "--files", feed)
    run("compact", "--index", index)
    run("export", "--index", index, "--output", export)
    run("restore", "--files", export, "--index", restored)
    run(
        "search",
        "--index",
        restored,
        "--files",
        calls,
        "--output",
        output,
        "--default-tenant",
        "shop",
    )
    assert collect_rows(spark.read.parquet(f"{output}/answers").drop("next_key")) == [
        (1, "query", 1, ["b"])
    ]
    assert spark.read.parquet(f"{output}/damaged_calls").count() == 2


def test_ingest_delete_export_restore_and_search(spark, tmp_path):
    uploads, index, export, restored, calls = map(
        tmp_path.joinpath, "uploads index export restored calls".split()
    )
    bodies = [
        {"id": object_id, "colour": "dark red", "size": size}
        for object_id, size in {"a": 10, "b": 9.5, "c": 1}.items()
    ]
    lines = [
        json.dumps({"upload_id": n, "body": json.dumps(body)})
        for n, body in enumerate(bodies)
    ]
    uploads.write_text("\n".join(lines))
    calls.write_text(
        json.dumps(
            {
                "search_id": 1,
                "api": "query",
                "query_text": 'colour:"dark red"',
                "sortby": "size",
            }
        )
    )

    run("ingest", "--files", uploads, "--index", index, "--default-tenant", "shop")
    Writer(SearchIndex(spark, index), "shop").remove_matching({"size": 1})
    run("export", "--index", index, "--output", export)
    run("restore", "--files", export, "--index", restored)
    for index_dir in (index, restored):
        run(
            "search",
            "--index",
            index_dir,
            "--files",
            calls,
            "--output",
            index_dir / "out",
            "--default-tenant",
            "shop",
        )
        assert collect_rows(spark.read.parquet(f"{index_dir}/out/answers")) == [
            (1, "query", 2, ["a", "b"], 1)
        ]


def test_append_preserves_existing_objects(spark, tmp_path):
    for upload_id, command in enumerate(["ingest", "append"]):
        (tmp_path / command).write_text(
            json.dumps({"upload_id": upload_id, "body": json.dumps({"id": command})})
        )
        run(command, "--files", tmp_path / command, "--index", tmp_path / "index")
    assert_same_rows(
        collect_rows(SearchIndex(spark, tmp_path / "index").objects().select("id")),
        [("ingest",), ("append",)],
    )


def test_runs_job_by_name(spark, make_tables, tmp_path):
    source = make_tables(
        indexed_objects=[{"docid": 1, "tenant": "t", "id": "a", "type": "post"}]
    ).path
    run(
        "job",
        "listings.count_by_type",
        "--source",
        source,
        "--output",
        tmp_path / "counts",
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "counts"))),
        [("t", "", 1, 1), ("t", "post", 1, 1)],
    )


@pytest.mark.parametrize(
    "arguments",
    [["rebuild", "--index", "i", "--app", " "], ["job", "no.such", "--output", "o"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        run(*arguments, "--source", "s")
