"""Check physical plans for data movement and recomputation when tables are too large to broadcast."""

import re
from dataclasses import replace

import pytest
from hopweave.queries import batches, graph, sampling, scoring


class PlanRecorder:
    """Capture the final physical plan of every query the session runs after the recorder is created."""

    def __init__(self, spark):
        self._context = spark.sparkContext._jsc.sc()
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._last_before = max(
            (execution.executionId() for execution in self._executions()), default=-1
        )

    def plans(self):
        execution_ids = [execution.executionId() for execution in self._executions()]
        return [
            PhysicalPlan(self._store.planGraph(execution_id))
            for execution_id in execution_ids
            if execution_id > self._last_before
        ]

    def steps(self, pattern):
        return [
            (plan, operator_id)
            for plan in self.plans()
            for operator_id, text in plan.texts.items()
            if re.search(pattern, text)
        ]

    def _executions(self):
        self._context.listenerBus().waitUntilEmpty()
        return _seq_to_list(self._store.executionsList())


class PhysicalPlan:
    def __init__(self, plan_graph):
        self.texts = {
            node.id(): node.desc() for node in _seq_to_list(plan_graph.allNodes())
        }
        self._parents = {
            edge.fromId(): edge.toId() for edge in _seq_to_list(plan_graph.edges())
        }

    def up_to_join(self, operator_id):
        """Return descriptions of the operator's ancestors, up to and including the first join."""
        ancestors = []
        while operator_id in self._parents and not (
            ancestors and "Join" in ancestors[-1]
        ):
            operator_id = self._parents[operator_id]
            ancestors.append(self.texts[operator_id])
        return ancestors


def _seq_to_list(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


@pytest.fixture
def recorder(spark, as_on_a_cluster):
    return PlanRecorder(spark)


@pytest.mark.parametrize(
    "query",
    [
        sampling.sample_blocks,
        sampling.sampled_forward,
        sampling.sampled_batch_gradients,
    ],
)
def test_each_layer_is_sampled_once(spark, small_dir, recorder, query):
    query(spark, small_dir).collect()
    assert len(recorder.steps(r"ArrowEvalPython \[positions")) == 2


@pytest.mark.parametrize(
    "query",
    [scoring.aggregate_messages, scoring.accuracy_by_degree, graph.full_neighbors],
)
def test_edge_endpoints_are_validated_once(spark, small_dir, recorder, query):
    query(spark, small_dir).collect()
    assert len(recorder.steps(r"Join.*\[(src|dst)_node_id.*LeftSemi")) == 2


def test_edges_are_filtered_to_targets_before_source_validation(
    spark, small_dir, recorder
):
    graph.full_neighbors(spark, small_dir).collect()
    [(plan, operator_id)] = recorder.steps(r"Join.*\[dst_node_id.*LeftSemi")
    assert "src_node_id" in plan.up_to_join(operator_id)[-1]


def test_shards_are_written_without_intermediate_materialization(
    spark, small_dir, recorder
):
    batches.write_node_shards(spark, small_dir)
    assert not recorder.steps("ExistingRDD.*feat")
