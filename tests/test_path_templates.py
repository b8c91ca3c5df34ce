"""Compare path template inference with a segment-by-segment reference implementation."""

from collections import Counter, defaultdict
from unittest.mock import patch

from footfall.models import path_templates as templates
from footfall.models.path_templates import infer_path_templates
from footfall.session import session_settings
from footfall.sources import load_table
from footfall.tuning import ROWS_PER_SLICE
from tests.support import rows


def reference_templates(paths: list[str | None]) -> list[tuple]:
    counts = Counter(path for path in paths if path is not None)
    segments = {path: path.split("/") for path in counts}
    for depth in range(max(map(len, segments.values()))):
        paths_at_depth = {
            path: parts for path, parts in segments.items() if len(parts) > depth
        }
        groups = defaultdict(Counter)
        for path, parts in paths_at_depth.items():
            groups[tuple(parts[:depth])][parts[depth]] += counts[path]
        for parts in paths_at_depth.values():
            group = groups[tuple(parts[:depth])]
            if (
                len(group) > 20
                and parts[depth]
                and 100 * group[parts[depth]] < group.total()
            ):
                parts[depth] = "*"
    n_paths = Counter(map(tuple, segments.values()))
    return sorted(
        (p, "/".join(parts), counts[p], n_paths[tuple(parts)])
        for p, parts in segments.items()
    )


def test_infers_known_templates_at_any_depth(make, either_size):
    paths = [f"/users/{n}/posts/{n * 7}" for n in range(150)] + [
        "/users/me",
        "/users/",
    ] * 2
    paths += ["/users/*/photo", "/users/999/photo", "", "/", "/Users/1", "a\n/", None]
    paths += [f"/few/{n}" for n in range(19)] + ["/few/most"] * 300
    paths += [f"/even/{n}" for n in range(100)]
    paths += ["/deep" + f"/x/{n}" * 150 for n in range(110)]
    requests = make("requests", "path", *[(path,) for path in paths])
    with patch.object(
        templates, "_settle_until_branching", wraps=templates._settle_until_branching
    ) as pass_spy:
        actual = rows(infer_path_templates(requests.union(requests)))
    assert actual == reference_templates(paths) and pass_spy.call_count <= 5
    assert {(template, n) for _, template, _, n in actual if n > 1} == {
        ("/users/*/posts/*", 150),
        ("/users/*/photo", 2),
        ("/deep" + "/x/*" * 150, 110),
    }


def test_mixed_aggregation_and_in_task_inference_matches_reference(spark, sample_site):
    requests = load_table(spark, sample_site, "requests")
    with session_settings(spark, {ROWS_PER_SLICE.name: 400}):
        actual = rows(infer_path_templates(requests))
    assert actual == reference_templates(
        [path for _, path in set(rows(requests, "request_id", "path"))]
    )
