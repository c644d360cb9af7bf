WITH counted AS (SELECT *, strftime(publication_day, '%Y%m%d') AS period FROM ($notices))
$gold_cells
