SELECT store, pick_id, -qty AS quantity FROM picks
