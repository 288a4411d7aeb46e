"""Jobs without reference SQL, checked against plain-Python versions over the small tables."""

from quarry.plans import staff as sf
from quarry.plans import tweets as tw
from quarry.tables import read_table


def _dedup(rows):
    seen, out = set(), []
    for r in rows:
        if r["id"] not in seen:
            seen.add(r["id"])
            out.append(r)
    return out


def test_hashtag_arrays(spark, odd_dir):
    posts = _dedup(read_table(spark, odd_dir, "tweet_feed").collect())
    want = {}
    for p in posts:
        ext = p["extended_tweet"]
        tags = [h["text"] for h in (ext["entities"]["hashtags"] or [])] if ext and ext["entities"] else []
        lower = [t.lower() for t in tags]
        words = [w.lower() for w in p["text"].split(" ") if w != ""]
        union = []
        for w in lower + words:
            if w not in union:
                union.append(w)
        want[p["id"]] = (lower, [t for t in tags if len(t) >= 6], len(tags), tags[0] if tags else None,
                         tags[::-1], sum(len(t) for t in tags), union)
    got = {r["id"]: tuple(r)[1:] for r in tw.tweet_hashtag_arrays(spark, odd_dir).collect()}
    assert got == want


def test_records_as_map(spark, odd_dir):
    staff = read_table(spark, odd_dir, "staff").collect()
    want = {r["emp_no"]: {c: (None if r[c] is None else str(r[c])) for c in sf.STAFF_FIELDS} for r in staff}
    got = {r["emp_no"]: r["fields"] for r in sf.staff_records_as_map(spark, odd_dir).collect()}
    assert got == want
