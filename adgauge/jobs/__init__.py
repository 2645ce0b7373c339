"""Jobs that write data: staged runs, the recommendation store, incremental refreshes and warehouse reloads."""
