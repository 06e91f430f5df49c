from restframe.cli import main

main()
