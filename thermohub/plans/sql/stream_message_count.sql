-- Final running message counts per hub partition and input name.
select partition, input_name, count(*) as n_messages from hub_messages group by 1, 2
