$daily_cells
