"""Check catalog, path, JDBC table and HBase table names against hand-computed values."""

from lineweave.jobs import naming
from lineweave.operators.settings import EMBEDDED_METASTORE
from lineweave.sources.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.estate import (
    timestamp_at,
    make_event,
    make_execution,
    leaf,
    write_input_tables,
)


def test_prefix_depends_on_catalog_mode(spark, tmp_path):
    settings = [
        {"app_id": "a", "metastore_uris": "thrift://ignored.example"},
        {
            "app_id": "b",
            "hive_enabled": True,
            "metastore_uris": " thrift://meta.example:9083 ",
            "enabled": False,
        },
        {
            "app_id": "c",
            "hive_enabled": True,
            "metastore_uris": " ",
            "jdo_driver": EMBEDDED_METASTORE,
        },
        {
            "app_id": "d",
            "hive_enabled": True,
            "jdo_url": "jdbc:mysql://meta.example/Hive",
        },
        {"app_id": "e", "hive_enabled": True},
    ]
    result = naming.catalog_prefixes(
        spark, write_input_tables(tmp_path, app_settings=settings)
    )
    assert to_sorted_rows(result, "app_id", "catalog_mode", "prefix", "collecting") == [
        ("a", "in_memory", "a.", True),
        ("b", "remote", "thrift://meta.example:9083.", False),
        ("c", "embedded", "c.", True),
        ("d", "local", "jdbc:mysql://meta.example/Hive.", True),
        ("e", "local", "null.", True),
    ]


def test_parses_database_names_from_jdbc_urls(spark, tmp_path):
    # The usernames and passwords are dummy test credentials.
    cases = [
        ("jdbc:db2://db.example:50000/Shop", "db2", "Shop"),
        ("jdbc:mariadb://db.example/Shop", "mariadb", "Shop"),
        (
            "jdbc:mysql://db.example:3306/Shop?user=etl&password=made-up",
            "mysql",
            "Shop",
        ),
        ("jdbc:mysql://db.example/Shop?zone=Europe/Oslo", "mysql", "Oslo"),
        ("jdbc:postgresql://db.example:5432/Shop", "postgresql", "Shop"),
        ("jdbc:postgresql:Shop", "postgresql", "jdbc:postgresql:Shop"),
        ("jdbc:derby://db.example/Shop", "derby", "Shop"),
        ("jdbc:derby://db.example/Shop;create=true", "derby", "Shop"),
        ("jdbc:derby:memory:Shop;create=true", "derby", "Shop"),
        ("jdbc:oracle:thin:etl/made-up@db.example:1521:Shop", "oracle", "Shop"),
        (
            "jdbc:sqlserver://db.example;databaseName=Shop;encrypt=true;",
            "sqlserver",
            "Shop",
        ),
        ("jdbc:sqlserver://db.example;databaseName=Shop", "sqlserver", "Shop"),
        ("jdbc:sqlserver://db.example;databasename=Shop", "sqlserver", ""),
        ("jdbc:teradata://db.example/DATABASE=Shop", "teradata", "Shop"),
        (
            "jdbc:teradata://db.example/DATABASE=Shop/CHARSET=UTF8,TMODE=ANSI",
            "teradata",
            "Shop",
        ),
        ("jdbc:sqlite:shop.db", "unsupported", ""),
        ("JDBC:mysql://db.example/Shop", "unsupported", ""),
        (None, "unsupported", ""),
    ]
    connections = [(n, "app", url, "Orders") for n, (url, *_) in enumerate(cases)]
    input_dir = write_input_tables(tmp_path / "in", connections=connections)
    assert to_sorted_rows(naming.jdbc_entities(spark, input_dir)) == [
        (n, dialect, database, "rdbms_table", f"{database.lower()}.orders", "Orders")
        for n, (_, dialect, database) in enumerate(cases)
    ]
    naming.rdbms_inventory(spark, input_dir, tmp_path / "out")
    assert to_sorted_rows(
        Warehouse(spark, tmp_path / "out").table("rdbms_report").read()
    ) == [(len(cases), 3)]


def test_resolves_paths_using_application_settings(spark, tmp_path):
    settings = [
        {"app_id": "hdfs", "default_fs": "hdfs://NN:8020/", "working_dir": "/user/ana"},
        {"app_id": "local", "default_fs": "file:///"},
    ]
    cases = [
        (
            "hdfs",
            "/Data//x/./",
            "hdfs_path",
            "hdfs://NN:8020/Data/x",
            "/data/x",
            "NN:8020",
        ),
        (
            "hdfs",
            "../bo/F",
            "hdfs_path",
            "hdfs://NN:8020/user/bo/F",
            "/user/bo/f",
            "NN:8020",
        ),
        ("hdfs", "../../../..", "hdfs_path", "hdfs://NN:8020/", "/", "NN:8020"),
        ("hdfs", "HDFS://nn/A", "fs_path", "HDFS://nn/A", "/a", None),
        (
            "hdfs",
            "hdfs:///a/../B%20c/",
            "hdfs_path",
            "hdfs:///a/../B%20c/",
            "/b%20c",
            None,
        ),
        ("local", "År/.hidden", "fs_path", "file:/År/.hidden", "/år/.hidden", None),
        ("unlisted", "/x", "fs_path", "file:/x", "/x", None),
        (
            "local",
            "https://Files.example/A?v=/1#top",
            "fs_path",
            "https://Files.example/A?v=/1#top",
            "/a",
            None,
        ),
        (
            "local",
            "https://Files.example",
            "fs_path",
            "https://Files.example",
            "https://files.example",
            None,
        ),
        ("local", "/a b", None, None, None, None),
        ("local", "", None, None, None, None),
        ("local", None, None, None, None, None),
    ]
    paths = [
        {"path_id": n, "app_id": app, "seen_at": timestamp_at(n), "path": path}
        for n, (app, path, *_) in enumerate(cases)
    ]
    input_dir = write_input_tables(tmp_path / "in", app_settings=settings, paths=paths)
    assert to_sorted_rows(naming.path_entities(spark, input_dir)) == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]
    naming.path_directory_inventory(spark, input_dir, tmp_path / "out")
    quarantine = Warehouse(spark, tmp_path / "out").table("path_quarantine").read()
    assert to_sorted_rows(quarantine, "path_id", "reason") == [
        (9, "illegal_path"),
        (10, "empty_path"),
        (11, "empty_path"),
    ]


def test_parses_hbase_names_only_from_valid_catalog_json(spark, tmp_path):
    # The last three catalog options are intentionally malformed.
    catalogs = [
        '{"table": {"namespace": "Ops", "name": "Ops:Meters"}}',
        '{"table": {"name": "Plain"}}',
        '{"table": {"name": "cut"}, "rowkey": "',
        '{"table": {"name": "trailing"}}}',
        '{"table": {"namespace": "nameless"}}',
    ]
    input_dir = write_input_tables(
        tmp_path,
        app_settings=[{"app_id": "app", "cluster_name": "East"}],
        executions=[make_execution(1)],
        plan_nodes=[
            leaf(1, None, n, leaf_kind="HBaseRelation", options={"catalog": catalog})
            for n, catalog in enumerate(catalogs)
        ],
    )
    assert to_sorted_rows(
        naming.hbase_inventory(spark, input_dir), "qualified_name", "name", "uri"
    ) == [
        ("default:plain@East", "plain", "default:plain"),
        ("ops:meters@East", "ops:meters", "ops:ops:meters"),
    ]


def test_stored_definitions_preserve_lists_maps_and_relations(spark, tmp_path):
    table = {
        "table_id": 1,
        "catalog_key": "app",
        "db": "db",
        "tbl": "people",
        "columns": [{"name": "user", "type": "string"}, {"name": "age", "type": "int"}],
        "partition_columns": ["age", None],
        "bucket_spec": {"Num Buckets": "4"},
        "storage": {"serde": "Lazy"},
    }
    input_dir = write_input_tables(
        tmp_path / "in",
        app_settings=[{"app_id": "app", "app_user": "ana"}],
        catalog_events=[make_event(1, "CreateDatabase")],
        catalog_databases=[
            {
                "db_id": 1,
                "catalog_key": "app",
                "name": "db",
                "properties": {"tier": "gold"},
            }
        ],
        catalog_tables=[table],
    )
    output = Warehouse(spark, tmp_path / "out")
    for job in (naming.db_entities, naming.table_entities, naming.storage_entities):
        job(spark, input_dir, output.folder)

    db_entity = output.table("db_entities").read().first()
    assert db_entity.attributes == {
        "name": "db",
        "description": "",
        "owner": "ana",
        "ownerType": "USER",
    }
    assert db_entity.maps == {"parameters": {"tier": "gold"}}
    table_entity = output.table("table_entities").read().first()
    assert table_entity.attributes["schemaDesc"] == "struct<user:string,age:int>"
    assert table_entity.lists == {
        "partitionColumnNames": ["age"],
        "unsupportedFeatures": [],
    }
    assert table_entity.maps == {"bucketSpec": {"Num Buckets": "4"}, "parameters": {}}
    assert to_sorted_rows(
        output.table("table_relations").read(), "rel", "target_qn"
    ) == [
        ("db", "app.db"),
        ("sd", "app.db.people.storageFormat"),
    ]
    assert output.table("storage_entities").read().first().attributes == {
        "serde": "Lazy",
        "compressed": "false",
    }
