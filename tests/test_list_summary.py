from peakwatch.operators import polls as P


def test_busiest_server_is_found_without_rebuilding_the_list(spark):
    lists = [[("A", 3), ("B", 15), ("A", 15)], [("A", 30), ("B", 12), ("A", 2)], [("A", 7), ("B", 7)],
             [("A", 0)], [], None, [("A", 1), ("B", 2), ("C", 9)]]
    df = spark.createDataFrame(list(enumerate(lists)), "id int, servers array<struct<name: string, players: bigint>>")
    summary = P.with_list_summary(df, cap=3)
    assert "array_max(transform" not in summary._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in summary.orderBy("id").select("active", "top_name", "top_players").collect()] == [
        (True, "A", 15), (True, "B", 12), (True, "A", 7), (False, None, None), (False, None, None),
        (False, None, None), (True, "C", 9)]
    capped = P.with_list_summary(df.where("id = 6"), cap=2).first()
    assert (capped.top_name, capped.top_players) == ("B", 2)
