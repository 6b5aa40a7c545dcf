"""What a plan shuffled when it ran."""


def largest_shuffle(df, metric):
    """The largest value of a metric among the shuffles of the plan, once it has run."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    found, todo = [0], [plan]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            todo.append(node.plan())
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            found.append(node.metrics().apply(metric).value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return max(found)
