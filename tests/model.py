"""A plain sequential model of registration, written from the rules, for tests."""

from __future__ import annotations

LIMIT = 15


def decide_one_by_one(requests, enrollment, waitlist, courses, students, limit=LIMIT, order="request_ts"):
    """requests: dicts with request_id, student_id, course_id and the order column.

    enrollment / waitlist: lists of (student_id, course_id) rows; courses:
    {course_id: capacity}; students: set of ids. Returns {request_id:
    (outcome, priority)} and the rows added to enrollment and waitlist.
    """
    seen, ordered = set(), []
    for r in sorted(requests, key=lambda r: (r[order], r["request_id"])):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            ordered.append(r)
    enrolled_pairs, waiting_pairs = set(enrollment), set(waitlist)
    enrolled_rows, waiting_rows = {}, {}
    for _, c in enrollment:
        enrolled_rows[c] = enrolled_rows.get(c, 0) + 1
    for _, c in waitlist:
        waiting_rows[c] = waiting_rows.get(c, 0) + 1
    out, added_e, added_w = {}, [], []
    for r in ordered:
        s, c = r["student_id"], r["course_id"]
        if (s, c) in enrolled_pairs:
            out[r["request_id"]] = ("already_enrolled", None)
        elif (s, c) in waiting_pairs:
            out[r["request_id"]] = ("already_waitlisted", None)
        elif c is None or c not in courses:
            out[r["request_id"]] = ("course_not_found", None)
        elif s is None or s not in students:
            out[r["request_id"]] = ("student_not_found", None)
        elif enrolled_rows.get(c, 0) < courses[c]:
            enrolled_rows[c] = enrolled_rows.get(c, 0) + 1
            enrolled_pairs.add((s, c))
            added_e.append(r)
            out[r["request_id"]] = ("enrolled", None)
        elif waiting_rows.get(c, 0) < limit:
            waiting_rows[c] = waiting_rows.get(c, 0) + 1
            waiting_pairs.add((s, c))
            added_w.append(r)
            out[r["request_id"]] = ("waitlisted", waiting_rows[c])
        else:
            out[r["request_id"]] = ("rejected_full", None)
    return out, added_e, added_w
