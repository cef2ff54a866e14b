"""Loading CSV exports from a folder: each file once, with a report per file."""

import json
from pathlib import Path

from sluice.sources.csv_files import LAYOUTS, layouts_with_names_at
from sluice.streaming.csv_folder import file_report, start_loading
from sluice.streaming.versions import read_batches

# Made-up users.
USERS = "id,email,first,last,created\n1,ada@shop.example,Ada,Doe,5,,,\n\r\nx,broken\n1,ada@shop.example,Ada,Doe,5,,,\n"
ITEM = "7,,5,red,toys,small,red toy,9.5\n"


def test_each_file_is_loaded_once(spark, scratch_dir):
    folder = Path(scratch_dir) / "exports"
    folder.mkdir()
    (folder / "users-1.csv").write_text(USERS)
    (folder / "orders-1.csv").write_text("header\n")
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"

    def run() -> set:
        start_loading(spark, str(folder), out, checkpoint, layouts_with_names_at(2, 3, 1)).awaitTermination()
        return {tuple(r) for r in file_report(spark, out).collect()}

    first = {("users-1.csv", "users", 3, 2, 1), ("orders-1.csv", "orders", 0, 0, 0)}
    assert run() == first
    assert run() == first
    (folder / "items-1.csv").write_text("header\n" + ITEM)
    assert run() == first | {("items-1.csv", "items", 1, 1, 0)}
    user = json.loads(read_batches(spark, f"{out}/users").first().payload)
    assert (user["firstName"], user["lastName"], user["emailAddress"]) == ("Ada", "Doe", "ada@shop.example")


def test_usual_positions_are_the_default_layout():
    assert layouts_with_names_at(1, 2, 3) == LAYOUTS
