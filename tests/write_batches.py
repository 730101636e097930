"""Write requests applied to a table: (outcomes, the table afterwards), both as plans."""

from ordermill.operators import commands as C


def status_updates(api, orders):
    outcomes = C.status_update_outcomes(api, orders)
    return outcomes, C.apply_order_updates(orders, outcomes)


def order_deletes(api, orders):
    outcomes = C.order_delete_outcomes(api, orders)
    return outcomes, C.without_deleted(orders, outcomes, "order_id")


def user_deletes(api, users):
    outcomes = C.user_delete_outcomes(api, users)
    return outcomes, C.without_deleted(users, outcomes, "user_id")
