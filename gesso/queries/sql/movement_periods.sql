SELECT movement_name, period_start, period_end FROM movements
