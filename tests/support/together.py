"""Run the Spark jobs of multiple tests concurrently, since a single test leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_for_selected_tests(request, run_case):
    """Call `run_case` with the `name` parameter of each selected test that uses the calling fixture.

    Return completed futures keyed by name, so each error is raised in the corresponding test.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in sorted(names)}
