from gradeloom.sources import folders
from tests.support.tables import write_files


def test_distributed_listing_matches_driver_listing(
    spark, tmp_path, mounted, monkeypatch
):
    names = ["a.csv", "x/.b.CSV", "x/y z/_c%20.csv", "x.csv/d.csv", "x/notes.txt"]
    write_files(tmp_path, {name: b"." * size for size, name in enumerate(names)})
    (tmp_path / "empty").mkdir()
    driver_listing = sorted(folders.list_exports(spark, mounted).collect())
    monkeypatch.setattr(folders, "_exports_below", None)
    assert (
        sorted(folders.list_exports(spark, str(tmp_path)).collect()) == driver_listing
    )
    assert [row.path for row in driver_listing] == sorted(names[:-1])
    assert folders.list_exports(spark, str(tmp_path / "empty")).isEmpty()
