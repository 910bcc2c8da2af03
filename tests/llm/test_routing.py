import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from carestrata.llm.routing import (
    FAN_OUT,
    Message,
    Router,
    group_by_task,
    pack,
    receive,
    unpack,
)


def grouped(tables):
    packets = pa.concat_tables(tables)
    return {
        task: packets.filter(pc.field("task") == task)
        for task in set(packets["task"].to_pylist())
    }


@given(
    arrays(
        st.sampled_from([bool, np.uint8, np.uint16, np.int32, np.uint32, np.int64]),
        st.integers(0, 40),
    )
)
def test_pack_round_trip_preserves_values_and_dtype(values):
    actual = unpack(pack(values))
    assert actual.dtype == values.dtype and np.array_equal(actual, values)


@settings(deadline=None, max_examples=50)
@given(
    st.integers(2, 30),
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(-(2**63), 2**63 - 1))),
        min_size=1,
        max_size=25,
    ),
)
def test_delivers_all_values_in_order_for_any_hop_count(fan_out, outboxes):
    router, sent, expected = Router(20, fan_out), [], {}
    for sender, outbox in enumerate(outboxes):
        addresses, values = (
            np.array(sorted(outbox, key=lambda entry: entry[0]), np.int64)
            .reshape(-1, 2)
            .T
        )
        sent.append(
            router.send(
                sender,
                Message.to(addresses, values).gaps(),
                Message.to(addresses[:0], values[:0]),
            )
        )
        for receiver, value in outbox:
            expected.setdefault(receiver, []).append((sender, value))
    for hop in range(1, router.hops):
        assert all(len(packets) <= fan_out for packets in sent)
        sent = [sent[0][:0], *map(router.relay(hop), grouped(sent).values())]
    inboxes = {
        receiver: receive(packets, 2)[0] for receiver, packets in grouped(sent).items()
    }
    assert {
        n: [*zip(np.repeat(msg.addresses, msg.lengths), msg.sums())]
        for n, msg in inboxes.items()
    } == expected


def test_routes_to_millions_of_receivers_in_three_hops_with_bounded_packets():
    router = Router(12_000_000)
    addresses = np.sort(np.random.default_rng(0).integers(0, 12_000_000, 300_000))
    packets = router.send(
        7_654_321, Message.to(addresses, np.ones(len(addresses), np.uint8))
    )
    assert (
        router.hops == 3
        and len(packets) <= FAN_OUT
        and packets.nbytes < 2 * len(addresses)
    )


def test_partition_count_exceeds_session_default_for_many_tasks(spark):
    assert (
        group_by_task(spark.range(400), 400, "id").count().rdd.getNumPartitions() == 100
    )
