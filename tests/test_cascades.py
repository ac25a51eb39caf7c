from tallyloom.operators.cascades import retweet_cascades


def _feed(spark, links):
    return spark.createDataFrame([("status", *link) for link in links] + [("delete", 1, 2)],
                                 "kind string, status_id bigint, retweet_of_id bigint")


def _by_hand(links):
    above = {}
    for status, to in links:
        if status is not None and to is not None:
            above[status] = min(to, above.get(status, to))
    found = {}
    for status in above:
        at, steps = status, 0
        while at in above and steps <= len(above):
            at, steps = above[at], steps + 1
        if at not in above:
            direct, total, depth = found.get(at, (0, 0, 0))
            found[at] = (direct + (steps == 1), total + 1, max(depth, steps))
    return found


def test_cascades_follow_links_to_their_end(spark):
    chain = [(i, i - 1) for i in range(101, 138)]
    star = [(i, 500) for i in range(501, 520)]
    circle = [(900, 901), (901, 902), (902, 900), (903, 900), (904, 904)]
    odd = [(None, 5), (6, None), (501, 500), (120, 7000), (7, 130)]
    links = chain + star + circle + odd
    got = {r.root_status_id: (r.direct_retweets, r.all_retweets, r.depth)
           for r in retweet_cascades(_feed(spark, links)).collect()}
    assert got == _by_hand(links) and got[100][2] == 37


def test_a_feed_without_retweets_has_no_cascades(spark):
    assert retweet_cascades(_feed(spark, [(1, None)])).count() == 0
    assert retweet_cascades(_feed(spark, [(1, 2), (2, 1)])).count() == 0
