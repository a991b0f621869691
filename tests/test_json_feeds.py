"""Reading JSON Lines feed files: routing by name, files of one kind together, malformed and empty input."""

import json

import pytest

from ratingscope.plans.files import build_view_from_files


def write_lines(path, records) -> str:
    path.write_text("".join(json.dumps(r) + "\n" for r in records))
    return str(path)


def test_view_from_files(spark, tmp_path):
    # Invented records for the test.
    time = "2017-01-02 03:04:05"
    paths = [
        write_lines(tmp_path / "business.json", [{"business_id": "b1", "name": "Café", "state": "NV", "categories": "Food"},
                                                 {"business_id": "b2"}]),
        write_lines(tmp_path / "review_1.json", [{"business_id": "b1", "review_id": "r1", "user_id": "u1", "stars": 4.0,
                                                  "date": time, "text": "two\nlines"}]),
        write_lines(tmp_path / "review_2.json", [{"business_id": "b1", "review_id": "r2", "user_id": "u9", "stars": 1.0}]),
        write_lines(tmp_path / "tip.json", [{"business_id": "b9", "user_id": "u1", "text": "of no business"}]),
    ]
    view = build_view_from_files(spark, paths, "business", str(tmp_path / "out"))
    rows = {r.business_id: r for r in view.collect()}
    assert set(rows) == {"b1", "b2"} and len(view.columns) == 13
    one, two = rows["b1"], rows["b2"]
    assert [(r.review_id, r.text, str(r.timestamp)) for r in one.REVIEW] == [("r1", "two\nlines", time), ("r2", None, "None")]
    assert (one.num_reviews, one.good_review_count, one.is_rfn, one.TIP, one.CHECKIN) == (2, 1, True, None, None)
    assert (two.REVIEW, two.num_reviews, two.business_name) == (None, 0, None)
    with pytest.raises(FileExistsError):
        build_view_from_files(spark, paths, "business", str(tmp_path / "out"))
    users = write_lines(tmp_path / "user.json", [{"user_id": "u1", "name": "Ann", "average_stars": 4.5}])
    [user] = build_view_from_files(spark, [users, *paths[1:]], "user", str(tmp_path / "users")).collect()
    assert (user.user_id, user.num_reviews, user.num_tips) == ("u1", 1, 1)
