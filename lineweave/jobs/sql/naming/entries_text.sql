-- The map in the column `entries` as key=value;... in key order.
coalesce(array_to_string(list_transform(list_sort(map_entries(entries)),
    lambda e: e.key || coalesce('=' || e.value, '')), ';'), '')
