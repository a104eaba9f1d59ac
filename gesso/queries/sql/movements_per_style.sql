SELECT *, rank() OVER (PARTITION BY style ORDER BY amount DESC) AS place FROM movement_styles
