"""Main text of made-up pages: linked lists, menus, comments and very deep pages."""

import time
import tracemalloc

from stakeflow.llm.html_text import main_text

LONG = "A sentence of some length, as articles have them, stands here. " * 3


def _links(*texts):
    return "<ul>" + "".join(f"<li><a href='/x'>{t}</a></li>" for t in texts) + "</ul>"


def test_linked_lists_of_an_article_stay_and_menus_go():
    titles = ("The history of the harbour in two volumes", "Letters from the northern islands, a selection")
    page = (f"<body>{_links('Home', 'News', 'About')}<article><p>{LONG}</p><p>{LONG} These towns took part:</p>"
            f"{_links('Ghent', 'Oslo')}<p>{LONG}</p>{_links('Next', 'Other page')}<p>{LONG}</p>{_links(*titles)}</article>"
            f"{_links('Imprint', 'Contact')}</body>")
    one = LONG.strip()
    assert main_text(page) == " ".join([one, f"{one} These towns took part:", "Ghent Oslo", one, one, *titles])


def test_discussions_are_comments():
    page = f"<body><article><p>{LONG}</p></article><section id='discussion'><p>I agree, {LONG}</p></section></body>"
    assert main_text(page) == LONG.strip()


def test_memory_grows_with_the_page_and_not_with_its_depth():
    def peak(tags):
        tracemalloc.start()
        began = time.perf_counter()
        assert main_text("<div>" * tags + f"<p>{LONG}</p>") == LONG.strip()
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used, time.perf_counter() - began

    (small, _), (large, seconds) = peak(10_000), peak(100_000)
    assert large < 15 * small and large < 200e6 and seconds < 30
