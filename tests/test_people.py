from feedmerge.plans.common import landing
from feedmerge.plans.people import purge


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_second_purge_changes_nothing(spark, data_root):
    L = landing(spark, f"{data_root}/sf0.001")
    candidates, applications = purge(L.current_candidates, L.current_applications, L.current_activities)
    stored = candidates.select(L.current_candidates.columns)
    again, letters = purge(stored, applications, L.current_activities)
    assert candidates.filter("expired").count() > 0
    assert again.filter("letters_removed > 0").count() == 0
    assert rows(again.select(stored.columns)) == rows(stored)
    assert rows(letters) == rows(applications)


def test_only_known_old_contacts_expire(spark):
    # People and letters made up for the test.
    def table(names, *values):
        return spark.createDataFrame(values, ", ".join(f"{n} string" for n in names.split()))

    candidates = table(
        "source id attributes_created_at attributes_updated_at attributes_first_name attributes_last_name attributes_email attributes_phone attributes_tags",
        *[("s", i, at, None, "Ann", "Lee", "a@x.example", "1234567", "[]") for i, at in (("old", "2020-01-01T00:00:00Z"), ("active", "2020-01-01T00:00:00Z"), ("unknown", "nan"))])
    applications = table(
        "source relationships_candidate_data_id attributes_created_at attributes_updated_at attributes_changed_stage_at attributes_rejected_at attributes_cover_letter",
        ("s", "old", "2021-01-01T00:00:00Z", None, None, None, "Dear all"), ("s", "old", None, None, None, None, "nan"), ("s", None, None, None, None, None, "Hello"))
    activities = table("source candidate_id attributes_created_at", ("s", "active", "2024-01-01T00:00:00Z"))
    people, letters = purge(candidates, applications, activities)
    assert {r["id"]: (r["expired"], r["attributes_email"], r["letters_removed"]) for r in people.collect()} == {
        "old": (True, None, 1), "active": (False, "a@x.example", 0), "unknown": (False, "a@x.example", 0)}
    assert sorted(str(r["attributes_cover_letter"]) for r in letters.collect()) == ["Hello", "None", "nan"]
